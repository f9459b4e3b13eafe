"""Per-user activity summaries: offer-page views and accepting clicks, net upsell revenue, and
support contacts.

Scale notes. The click fact is the largest input and one shared test account may hold a large
share of its rows. Every summary here is an "ever happened" flag (MAX) or a sum, so it is
aggregated before any join that could fan out or concentrate rows:

* the scan keeps only offer-page rows from the start date that can be a view or a confirm
  (pushed to Parquet as IN / >= filters);
* staging is matched with a left-semi join on (event_id, load_date), partitioned by event id, which
  the hot account key does not skew;
* flags are reduced per account key with a map-side partial aggregate (the hot key becomes one
  row per task), and only then joined to the key dimension and reduced per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions import day_of, ever, flag
from funnelkit.spec import ExperimentConfig

CLICK_COLUMNS = ["event_id", "load_date", "account_key", "product_year", "event_at", "page", "event_name", "action"]


def staged_clicks(click_events: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Click rows with at least one staging row of equal event_id and load_date (NULL never
    matches). Repeated staging rows add nothing; repeated click rows stay. The narrow staging keys
    are hashed, so the wide click rows need no sorting, which would spill them to disk."""
    keys = staged_events.select("event_id", "load_date").hint("shuffle_hash")
    return click_events.join(keys, ["event_id", "load_date"], "left_semi")


def user_keys(account_keys: DataFrame) -> DataFrame:
    return account_keys.where(F.col("unit_id").isNotNull() & F.col("account_key").isNotNull()).select(
        "account_key", "unit_id"
    )


def resolved_events(click_events: DataFrame, staged_events: DataFrame, account_keys: DataFrame) -> DataFrame:
    """Staged click facts mapped to users through the account-key dimension; a key of two users
    yields the event for both."""
    return (
        staged_clicks(click_events, staged_events)
        .join(user_keys(account_keys).hint("shuffle_hash"), "account_key", "inner")
        .select("unit_id", *CLICK_COLUMNS)
    )


def is_view(cfg: ExperimentConfig) -> Column:
    """Event-name test of a view: NULL, empty, or the view event (one space does not count)."""
    name = F.col("event_name")
    return name.isNull() | name.isin("", cfg.spec.view_event)


def is_confirm(cfg: ExperimentConfig) -> Column:
    return F.col("event_name") == F.lit(cfg.spec.confirm_event)


def qualifying_view(cfg: ExperimentConfig) -> Column:
    """A view counted by the funnel: offer page, product year, since the start date."""
    return (
        is_view(cfg)
        & (F.col("product_year") == F.lit(cfg.spec.product_year))
        & F.col("page").isin(cfg.pages)
        & (day_of("event_at") >= F.lit(cfg.spec.start_date))
    )


def qualifying_click(cfg: ExperimentConfig) -> Column:
    """An engagement on an offer page since the start date; the product year is not tested."""
    return is_confirm(cfg) & F.col("page").isin(cfg.pages) & (day_of("event_at") >= F.lit(cfg.spec.start_date))


def offer_page_rows(click_events: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Scan filter shared by views and clicks. Written as plain column predicates so Parquet
    receives `page IN (...)` and `event_at >= start` as pushed filters."""
    spec = cfg.spec
    name = F.col("event_name")
    return click_events.where(
        F.col("page").isin(cfg.pages)
        & (day_of("event_at") >= F.lit(spec.start_date))
        & (
            ((name.isNull() | name.isin("", spec.view_event)) & (F.col("product_year") == F.lit(spec.product_year)))
            | (name == F.lit(spec.confirm_event))
        )
    )


def offer_flag_columns(cfg: ExperimentConfig) -> dict[str, Column]:
    """Row-level 0/1 markers of an offer-page row: a qualifying view, a qualifying click, a view
    of each variant's page, and a click matching each offer rule (own page and action)."""
    view, click = qualifying_view(cfg), qualifying_click(cfg)
    out = {"has_view": flag(view), "has_confirm": flag(click)}
    for v in cfg.variants:
        out[cfg.view_column(v)] = flag(view & (F.col("page") == F.lit(v.page)))
    pages = {v.variant_id: v.page for v in cfg.variants}
    for r in cfg.rules:
        out[r.column] = flag(click & (F.col("page") == F.lit(pages[r.variant_id])) & (F.col("action") == F.lit(r.action)))
    return out


def _flag_aggregates(cfg: ExperimentConfig) -> list[Column]:
    return [F.max(c).alias(name) for name, c in offer_flag_columns(cfg).items()]


def offer_activity(
    click_events: DataFrame, staged_events: DataFrame, account_keys: DataFrame, cfg: ExperimentConfig
) -> DataFrame:
    """One row per user with any qualifying view or click: has_view, has_confirm, the view flag
    of every variant page and the confirm flag of every offer rule.

    Flags are first reduced per account key (partial + final aggregate), then joined to the
    key dimension and reduced per user; MAX is distributive, so this equals reducing the fully
    resolved events per user.
    """
    flag_columns = ["has_view", "has_confirm", *cfg.view_columns, *cfg.rule_columns]
    per_key = (
        staged_clicks(offer_page_rows(click_events, cfg), staged_events)
        .where(F.col("account_key").isNotNull())
        .groupBy("account_key")
        .agg(*_flag_aggregates(cfg))
    )
    return (
        per_key.join(user_keys(account_keys), "account_key", "inner")
        .groupBy("unit_id")
        .agg(*[F.max(c).alias(c) for c in flag_columns])
    )


def view_flags_from(activity: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    return activity.where(F.col("has_view") == 1).select("unit_id", *cfg.view_columns)


def confirm_flags_from(activity: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    return activity.where(F.col("has_confirm") == 1).select("unit_id", *cfg.rule_columns)


def view_flags(click_events, staged_events, account_keys, cfg: ExperimentConfig) -> DataFrame:
    """Per user, which offer pages of the experiment the user ever viewed."""
    return view_flags_from(offer_activity(click_events, staged_events, account_keys, cfg), cfg)


def confirm_flags(click_events, staged_events, account_keys, cfg: ExperimentConfig) -> DataFrame:
    """Per user, which offer rules (own page and accept action) the user ever clicked."""
    return confirm_flags_from(offer_activity(click_events, staged_events, account_keys, cfg), cfg)


def qualifying_revenue_lines(
    revenue_lines: DataFrame, listed_products: DataFrame, cfg: ExperimentConfig, *, since_start: bool = True
) -> DataFrame:
    """Sales lines that count as upsell revenue: fiscal year, listed item, promotion not excluded
    (NULL promotions kept, other spellings kept). `since_start=False` selects the lines before the
    start date instead (the pre-period covariate)."""
    spec = cfg.spec
    date_test = F.col("sale_date") >= F.lit(spec.start_date)
    if not since_start:
        date_test = F.col("sale_date") < F.lit(spec.start_date)
    lines = revenue_lines.where(
        (F.col("fiscal_year") == F.lit(spec.fiscal_year))
        & date_test
        & (F.col("promo").isNull() | ~F.col("promo").isin(list(spec.excluded_promos)))
    )
    listed = listed_products.where(F.col("listed")).select("item_id")
    return lines.join(listed, "item_id", "left_semi")


def unit_revenue(revenue_lines: DataFrame, listed_products: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Net upsell revenue per user (refunds included, NULL amounts ignored, repeats counted)."""
    return (
        qualifying_revenue_lines(revenue_lines, listed_products, cfg)
        .where(F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(F.sum("amount").alias("total_revenue"))
    )


def qualifying_contacts(care_contacts: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Handled contact legs of the business unit and country in a review or expert queue since
    the start date. Only the country test ignores case; white space is kept."""
    spec = cfg.spec
    countries = list(spec.countries)
    return care_contacts.where(
        (day_of("started_at") >= F.lit(spec.start_date))
        & (F.col("business_unit") == F.lit(spec.business_unit))
        & (F.col("handled") == F.lit(1))
        & F.col("queue").isin(list(cfg.review_queues + cfg.expert_queues))
        & (F.upper(F.col("agent_country")).isin(countries) | F.upper(F.col("skill_country")).isin(countries))
    )


def _contact_aggregates(cfg: ExperimentConfig) -> list[Column]:
    return [
        ever(F.col("queue").isin(list(cfg.review_queues))).alias("contact_review"),
        ever(F.col("queue").isin(list(cfg.expert_queues))).alias("contact_nonreview"),
    ]


def contact_flags(care_contacts: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """Per contact id text as stored: reached a review queue, reached an expert queue."""
    return (
        qualifying_contacts(care_contacts, cfg)
        .where(F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(*_contact_aggregates(cfg))
    )


def contact_unit_id(column: str = "unit_id") -> Column:
    """The user id a contact id text names under exact text matching: the text must be the
    canonical decimal form of a BIGINT ('007', ' 7' and 'abc' give NULL, never an error)."""
    text = F.col(column)
    as_long = text.try_cast("bigint")
    return F.when(as_long.cast("string") == text, as_long)


def contact_flags_by_unit(care_contacts: DataFrame, cfg: ExperimentConfig) -> DataFrame:
    """`contact_flags` keyed by BIGINT user id. Converting the text key before aggregating keeps
    every per-user summary hash-partitioned the same way, so joining them to the cohort needs no
    extra exchange for a text-typed key."""
    return (
        qualifying_contacts(care_contacts, cfg)
        .select(contact_unit_id().alias("unit_id"), "queue")
        .where(F.col("unit_id").isNotNull())
        .groupBy("unit_id")
        .agg(*_contact_aggregates(cfg))
    )
