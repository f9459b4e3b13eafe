"""DataFrame -> DataFrame operators of the experiment funnel."""
