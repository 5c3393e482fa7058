"""Reports that bring several metrics together: opportunities, campaigns, managers, steps, forecasts and the scorecard."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.operators.latest import latest_per_key
from dealscope.operators.sequence import with_neighbour
from dealscope.plans.cycle_times import create_to_sign_time, milestone_code
from dealscope.plans.status import CLOSED_STAGES, current_status, last_stage_change, product_rollup
from dealscope.plans.volumes import quotes_per_opportunity
from dealscope.tables import Tables

MONEY = "decimal(18,2)"
CLOSED_WON = "5 Closed Won"
SELLING_STAGES = ("2 Solve", "3 Propose", "4 Negotiate")
OPEN_STAGES = ("0 Identify", "1 Qualify", *SELLING_STAGES)
MANAGER_LEVELS = 16
# Rank error of approximate quantiles: one part in this many.
QUANTILE_ACCURACY = 1000
DEFAULT_AS_OF = dt.datetime(2018, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


def _money(amount: Column) -> Column:
    """Sum of an amount, 0 over nothing."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def opportunity_report(opportunities: DataFrame, stage_history: DataFrame, milestones: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Every opportunity with its current status, quotes, signing and products; dates stay typed.

    Each lookup has one row per opportunity, so all joins share one distribution by ``opp_id``.
    """
    status = current_status(stage_history).select("opp_id", F.col("event_name").alias("status"))
    quotes = quotes_per_opportunity(milestones).select("opp_id", F.col("value").alias("quotes"))
    signed = create_to_sign_time(milestones).select("opp_id", F.col("end_date").alias("signed_date"), F.col("value").alias("days_to_sign"))
    levels = [f"level{n}" for n in range(1, 5)]
    products = product_rollup(price_lines).select("opp_id", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in levels])
    rows = opportunities
    for part in (status, quotes, signed, products):
        rows = rows.join(part, "opp_id", "left")
    return rows.select(
        "opp_id",
        "opp_name",
        "account_name",
        "region",
        "booking",
        "status",
        F.to_date("created_ts").alias("created_date"),
        F.to_date("closed_ts").alias("closed_date"),
        "quotes",
        "signed_date",
        "days_to_sign",
        *levels,
    )


def milestone_steps(milestones: DataFrame) -> DataFrame:
    """Each milestone of a quote version and the next one, with the seconds between them.

    Repeated rows count once.  The next row is looked up per day, so a quote version with very
    many milestones spreads over several tasks.
    """
    rows = milestones.where(F.col("milestone_ts").isNotNull() & F.col("milestone_id").isNotNull())
    rows = rows.select("quote_id", "quote_version", "milestone_ts", milestone_code().alias("code")).distinct()
    linked = with_neighbour(rows, ["quote_id", "quote_version"], ["milestone_ts", "code"], ["milestone_ts", "code"], "_next", "next")
    micros = F.unix_micros("_next.milestone_ts") - F.unix_micros("milestone_ts")
    return linked.where(F.col("_next").isNotNull()).select(
        F.col("code").alias("from_code"), F.col("_next.code").alias("to_code"), "quote_id", (micros / 1_000_000).alias("seconds")
    )


def milestone_bottlenecks(steps: DataFrame) -> DataFrame:
    """Per step from one milestone code to the next: occurrences, quotes, and mean, median and 90th percentile of the wait.

    The quantiles are summaries that merge, so a step that holds a large share of all rows is
    combined before the shuffle; their rank is off by at most one in ``QUANTILE_ACCURACY``.
    """
    step = ["from_code", "to_code"]
    quantiles = F.percentile_approx("seconds", [0.5, 0.9], QUANTILE_ACCURACY).alias("q")
    waits = steps.groupBy(*step).agg(F.count("*").alias("n"), F.avg("seconds").alias("mean_seconds"), quantiles)
    quotes = steps.select(*step, "quote_id").distinct().groupBy(*step).agg(F.count("*").alias("quotes"))
    rows = waits.join(quotes, step)
    return rows.select(*step, "n", "quotes", "mean_seconds", F.col("q")[0].alias("median_seconds"), F.col("q")[1].alias("p90_seconds"))


def manager_rollup(opportunities: DataFrame, users: DataFrame) -> DataFrame:
    """Opportunities and bookings of every manager above the opportunities' owners.

    Bookings are summed per owner before they are handed up the chain, so the top manager
    receives one row per owner, not one per opportunity.
    """
    stage, booking = F.col("stage"), F.col("booking")
    owned = opportunities.groupBy("owner_id").agg(
        F.count("*").alias("opportunities"),
        F.sum(F.when(stage.isin(*SELLING_STAGES), booking)).alias("open_booking"),
        F.sum(F.when(stage == CLOSED_WON, booking)).alias("won_booking"),
    )
    levels = F.array_distinct(F.array_compact(F.array(*[f"level_{n}" for n in range(MANAGER_LEVELS)])))
    chains = users.select(F.col("user_id").alias("owner_id"), F.explode(levels).alias("manager_id"))
    sums = owned.join(chains, "owner_id").groupBy("manager_id").agg(
        F.count("*").alias("owners"),
        F.sum("opportunities").alias("opportunities"),
        _money(F.col("open_booking")).alias("open_booking"),
        _money(F.col("won_booking")).alias("won_booking"),
    )
    first = F.min(F.struct("user_id", "user_name")).alias("first")
    names = users.where(F.col("employee_id").isNotNull()).groupBy(F.col("employee_id").alias("manager_id")).agg(first)
    rows = sums.join(names, "manager_id", "left")
    return rows.select("manager_id", F.col("first.user_name").alias("manager_name"), "owners", "opportunities", "open_booking", "won_booking")


# Funnel stage of a row -> report column.
FUNNEL_COUNTS = {"Inquiry": "inquiries", "MQL": "mql", "SAL": "sal", "SQL": "sql", "WIN": "wins"}


def campaign_report(campaigns: DataFrame, funnel_rows: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Every campaign with its funnel counts, won bookings, cost per win and return on spend.

    Funnel rows are first reduced to one row per campaign and won opportunity, which counts all
    stages and gives each won opportunity's booking to the campaign once.
    """
    won = F.when(F.col("event_name") == "WIN", F.col("opp_id")).alias("opp_id")
    counts = [F.count_if(F.col("event_name") == stage).alias(name) for stage, name in FUNNEL_COUNTS.items()]
    per_win = funnel_rows.groupBy("campaign_id", won).agg(*counts).join(opportunities.select("opp_id", "booking"), "opp_id", "left")
    names = list(FUNNEL_COUNTS.values())
    sums = per_win.groupBy("campaign_id").agg(*[F.sum(c).alias(c) for c in names], F.sum("booking").alias("won_booking"))
    rows = campaigns.select("campaign_id", "campaign_type", "cost").join(sums, "campaign_id", "left")
    rows = rows.select("campaign_id", "campaign_type", "cost", *[F.coalesce(c, F.lit(0)).alias(c) for c in names], F.coalesce("won_booking", F.lit(0)).cast(MONEY).alias("won_booking"))
    cost = F.col("cost").cast("double")
    return rows.select(
        "*",
        F.when(F.col("wins") > 0, cost / F.col("wins")).alias("cost_per_win"),
        F.when(cost != 0, F.col("won_booking").cast("double") / cost).alias("return_ratio"),
    )


def stages_as_of(stage_history: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each opportunity's stage at a time, and the open stages it had passed by then (``passed``)."""
    rows = stage_history.where(F.col("opp_id").isNotNull() & (F.col("changed_ts") <= F.lit(as_of)))
    latest = F.max(F.struct("changed_ts", "history_id", "stage")).alias("latest")
    seen = F.collect_set(F.when(F.col("stage").isin(*OPEN_STAGES), F.col("stage"))).alias("passed")
    return rows.groupBy("opp_id").agg(latest, seen).select("opp_id", F.col("latest.stage").alias("stage"), "passed")


def booking_forecast(stages: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Open opportunities with the share of earlier ones that were won after passing the same stage, and the booking to expect."""
    closed = stages.where(F.col("stage").isin(*CLOSED_STAGES))
    won = F.when(F.col("stage") == CLOSED_WON, 1.0).otherwise(0.0).alias("won")
    shares = closed.select(F.explode("passed").alias("stage"), won).groupBy("stage").agg(F.avg("won").alias("win_share"))
    rows = stages.where(F.col("stage").isin(*OPEN_STAGES)).select("opp_id", "stage")
    # One row per open stage at most.
    rows = rows.join(F.broadcast(shares), "stage", "left").join(opportunities.select("opp_id", "region", "booking"), "opp_id", "left")
    return rows.select("opp_id", "stage", "region", "booking", "win_share", (F.col("booking").cast("double") * F.col("win_share")).alias("expected"))


def metric_scorecard(facts: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Metric facts summed up per metric, region and month of their end (or else start) date; nulls are groups of their own.

    Facts are first reduced to one row per metric, month and opportunity, so an
    opportunity with very many facts reaches the join as a few rows.
    """
    month = F.trunc(F.coalesce("end_date", "start_date"), "month").alias("month")
    sums = [F.count("*").alias("n"), F.count("value").alias("k"), F.sum("value").alias("total"), F.min("value").alias("low"), F.max("value").alias("high")]
    per_opp = facts.groupBy("event_name", month, "opp_id").agg(*sums)
    rows = per_opp.join(opportunities.select("opp_id", "region"), "opp_id", "left")
    return rows.groupBy("event_name", "region", "month").agg(
        F.sum("n").alias("n"),
        F.count("opp_id").alias("opportunities"),
        (F.sum("total") / F.sum("k")).alias("mean_value"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
    )


def touch_attribution(stage_history: DataFrame, opportunities: DataFrame, people: DataFrame, activities: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaigns with the bookings they helped to win: every touch before a win earns an equal share of its booking.

    Touches are counted per opportunity and campaign first, so the shares are worked out on few rows.
    """
    rows = stage_history.where(F.col("opp_id").isNotNull() & F.col("changed_ts").isNotNull())
    won = latest_per_key(rows, ["opp_id"], ["changed_ts", "history_id"], ["stage", "changed_ts"]).where(F.col("stage") == CLOSED_WON)
    persons = people.select("person_id", "opp_id").join(won.select("opp_id", F.col("changed_ts").alias("won_ts")), "opp_id")
    typed = campaigns.where(F.col("campaign_type").isNotNull()).select("campaign_id", "campaign_type")
    acts = activities.dropDuplicates(["activity_id"]).join(typed, "campaign_id").join(persons, "person_id")
    counts = acts.where(F.col("activity_ts") <= F.col("won_ts")).groupBy("opp_id", "campaign_id", "campaign_type").agg(F.count("*").alias("touches"))
    share = F.col("touches") / F.sum("touches").over(Window.partitionBy("opp_id"))
    shares = counts.withColumn("share", share).join(opportunities.select("opp_id", F.col("booking").cast("double")), "opp_id", "left")
    return shares.groupBy("campaign_id", "campaign_type").agg(
        F.sum("touches").alias("touches"),
        F.count("*").alias("wins"),
        F.sum(F.coalesce(F.col("booking") * F.col("share"), F.lit(0.0))).alias("credited"),
    )


def company_name(name: Column) -> Column:
    """A name as it is compared: without case, outer white space and runs of white space; null if nothing is left."""
    return F.nullif(F.lower(F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " "))), F.lit(""))


def account_engagement(opportunities: DataFrame, people: DataFrame, activities: DataFrame) -> DataFrame:
    """Every account with its open opportunities, and the contacts and campaign touches of its company names.

    Contacts are summed up per name before names meet accounts, so a name shared by many accounts and
    people never makes pairs of the two.
    """
    is_open = F.col("stage").isin(*SELLING_STAGES)
    accounts = opportunities.groupBy("account_id").agg(F.count_if(is_open).alias("open_opportunities"), _money(F.when(is_open, F.col("booking"))).alias("open_booking"))
    names = opportunities.select("account_id", company_name(F.col("account_name")).alias("name")).where(F.col("name").isNotNull()).distinct()
    touched = activities.dropDuplicates(["activity_id"]).groupBy("person_id").agg(F.count("*").alias("touches"), F.max("activity_ts").alias("last_touch_ts"))
    persons = people.select("person_id", company_name(F.col("organization")).alias("name")).where(F.col("name").isNotNull())
    sums = [F.sum("touches").alias("touches"), F.max("last_touch_ts").alias("last_touch_ts")]
    per_name = persons.join(touched, "person_id", "left").groupBy("name").agg(F.count("*").alias("contacts"), *sums)
    engaged = names.join(per_name, "name").groupBy("account_id").agg(F.sum("contacts").alias("contacts"), *sums)
    zero = F.lit(0).cast("long")
    return accounts.join(engaged, "account_id", "left").select(
        "account_id", "open_opportunities", "open_booking", F.coalesce("contacts", zero).alias("contacts"), F.coalesce("touches", zero).alias("touches"), "last_touch_ts"
    )


def closing_curve(stage_history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per segment and number of days until a close: opportunities at risk, closed ones, and the share still open.

    The share is the Kaplan-Meier estimate: opportunities not yet closed count as long as they have been watched.
    Only one row per segment and day count reaches the windows.
    """
    dated = stage_history.where(F.col("opp_id").isNotNull() & F.col("changed_ts").isNotNull())
    first = dated.groupBy("opp_id").agg(F.min("changed_ts").alias("first_ts"))
    last = last_stage_change(stage_history).select("opp_id", "stage", "changed_ts")
    watched = stage_history.agg(F.max("changed_ts").alias("latest_ts"))
    closed = F.coalesce(F.col("stage").isin(*CLOSED_STAGES), F.lit(False))
    spans = first.join(last, "opp_id").crossJoin(F.broadcast(watched))  # one row
    micros = F.unix_micros(F.when(closed, F.col("changed_ts")).otherwise(F.col("latest_ts"))) - F.unix_micros("first_ts")
    spans = spans.select("opp_id", closed.alias("is_closed"), F.call_function("div", micros, F.lit(86_400_000_000)).alias("days"))
    spans = spans.join(opportunities.select("opp_id", "segment"), "opp_id", "left")
    counts = spans.groupBy("segment", "days").agg(F.count("*").alias("n"), F.count_if("is_closed").alias("closed"))
    by_days = Window.partitionBy("segment").orderBy("days")
    rows = counts.withColumn("at_risk", F.sum("n").over(by_days.rowsBetween(0, Window.unboundedFollowing))).where(F.col("closed") > 0)
    stay = F.product(1 - F.col("closed") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0))
    return rows.select("segment", "days", "at_risk", "closed", stay.alias("open_share"))


def pipeline_flow(stage_history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per week (a Sunday, 00:00 UTC) and stage: opportunities and bookings in it, and how many entered and left since the week before.

    Each opportunity's last stage of a week is carried to the next one that differs as a span of weeks.  Spans add up as
    changes at their ends, so no opportunity is repeated for the weeks it stays in a stage.
    """
    week = 7 * 86_400_000_000
    sunday = 3 * 86_400_000_000  # 4 January 1970 was the first Sunday
    number = F.call_function("div", F.unix_micros("changed_ts") - sunday - 1, F.lit(week)) + 1
    rows = stage_history.where(F.col("changed_ts").isNotNull()).withColumn("week", number)
    bounds = rows.agg(F.min("week").alias("first"), F.max("week").alias("last"))
    rows = rows.where(F.col("opp_id").isNotNull())
    ends = latest_per_key(rows, ["opp_id", "week"], ["changed_ts", "history_id"], ["stage"])
    order = Window.partitionBy("opp_id").orderBy("week")
    before = F.lag(F.struct("stage")).over(order)
    moves = ends.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.stage").eqNullSafe(F.col("stage")))
    moves = moves.join(opportunities.select("opp_id", "booking"), "opp_id", "left")
    booking = F.coalesce("booking", F.lit(0)).cast(MONEY)
    enter = F.struct(F.col("stage"), F.lit(1).alias("entered"), F.lit(0).alias("left_stage"), booking.alias("booking"))
    leave = F.when(F.col("before").isNotNull(), F.struct(F.col("before.stage"), F.lit(0).alias("entered"), F.lit(1).alias("left_stage"), (-booking).cast(MONEY).alias("booking")))
    sums = [F.sum(c).alias(c) for c in ("entered", "left_stage", "booking")]
    flows = moves.select("week", F.inline(F.array_compact(F.array(enter, leave)))).groupBy("week", "stage").agg(*sums)
    # Every week from a stage's first move to the last week of the history: a few rows per week.
    weeks = flows.select("stage").distinct().crossJoin(F.broadcast(bounds)).select("stage", F.explode(F.sequence("first", "last")).alias("week"))
    flows = weeks.unionByName(flows, allowMissingColumns=True).groupBy("week", "stage").agg(*sums)
    so_far = Window.partitionBy("stage").orderBy("week")
    entered, left = F.coalesce("entered", F.lit(0)), F.coalesce("left_stage", F.lit(0))
    standing = flows.select(
        F.date_add(F.lit(dt.date(1970, 1, 4)), (F.col("week") * 7).cast("int")).alias("week"),
        "stage",
        F.sum(entered - left).over(so_far).alias("in_stage"),
        F.coalesce(F.sum("booking").over(so_far), F.lit(0)).cast(MONEY).alias("booking"),
        entered.alias("entered"),
        left.alias("left_stage"),
    )
    return standing.where((F.col("in_stage") > 0) | (F.col("left_stage") > 0))


# Column of a table -> column of another table that should hold its keys.
LINKS = {
    **{f"{table}.opp_id": "opportunities.opp_id" for table in ("milestones", "stage_history", "team_forms", "support_requests", "price_lines", "people")},
    **{f"{column}_id": "milestones.quote_id" for column in ("price_lines.quote", "contract_log.quote", "milestones.base_quote")},
    "opportunities.owner_id": "users.user_id",
    "activities.person_id": "people.person_id",
    "lead_history.lead_id": "people.lead_id",
    "activities.campaign_id": "campaigns.campaign_id",
}


def link_keys(tables: Tables, links: dict[str, str] = LINKS) -> DataFrame:
    """Distinct keys of every link with their rows, and whether the other table holds them (``known``).

    Keys are counted before they meet the other table, so a very frequent key is one row there.
    """

    def keys(column: str) -> DataFrame:
        table, name = column.split(".")
        return getattr(tables, table).select(F.col(name).cast("long").alias("key"))

    counted = [keys(c).groupBy("key").agg(F.count("*").alias("rows")).select(F.lit(c).alias("link"), F.lit(to).alias("holder"), "key", "rows") for c, to in links.items()]
    held = [keys(to).where("key is not null").distinct().select(F.lit(to).alias("holder"), "key", F.lit(True).alias("known")) for to in sorted(set(links.values()))]
    rows = reduce(DataFrame.union, counted).join(reduce(DataFrame.union, held), ["holder", "key"], "left")
    return rows.select("link", "key", "rows", F.coalesce("known", F.lit(False)).alias("known"))


def link_audit(keys: DataFrame, links: dict[str, str] = LINKS) -> DataFrame:
    """Per link: rows, rows without a key, rows whose key the other table lacks, and the number of such keys."""
    lost = F.col("key").isNotNull() & ~F.col("known")
    sums = keys.groupBy("link").agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_keys"),
        F.sum(F.when(lost, F.col("rows"))).alias("unmatched_rows"),
        F.count_if(lost).alias("unmatched_keys"),
    )
    names = keys.sparkSession.createDataFrame([(link,) for link in links], "link string")
    return names.join(sums, "link", "left").na.fill(0)
