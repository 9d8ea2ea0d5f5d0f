"""Compare contract prices and settlements with weather data."""

from __future__ import annotations

from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import times
from skyledger.operators import candles
from skyledger.operators.candles import STATION_EVENT_KEY
from skyledger.operators.events import covers_temperature
from skyledger.operators.ordering import asof_join, asof_join_within, cumulative_frame


def reconcile_highs(
    daily_ranges: DataFrame, sensor_minutes: DataFrame, reports: DataFrame
) -> DataFrame:
    """Reconcile daily highs across hourly reports, sensor readings and climate reports."""
    day_key = ["station_id", "local_date"]
    high_cols = ["report_high_f", "sensor_high_f", "climate_high_f"]
    official = reports.withColumnRenamed("summary_date", "local_date")
    source_dfs = [
        daily_ranges.selectExpr(*day_key, "high_f AS report_high_f"),
        sensor_minutes.selectExpr(*day_key, "temp_f AS sensor_high_f"),
        official.selectExpr(*day_key, "max_temp_f AS climate_high_f"),
    ]
    highs = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), source_dfs)
    has_one_source = F.size(F.array_compact(F.array(*high_cols))) == 1
    verdict = (
        F.when(has_one_source, "single")
        .when(F.col("spread_f") == 0, "agree")
        .otherwise("differ")
    )
    return (
        highs.dropna(how="all", subset=high_cols)
        .groupBy(*day_key)
        .agg(*[F.max(name).alias(name) for name in high_cols])
        .withColumns(
            {
                "report_gap_f": F.expr("report_high_f - climate_high_f"),
                "sensor_gap_f": F.expr("sensor_high_f - climate_high_f"),
                "spread_f": F.greatest(*high_cols) - F.least(*high_cols),
            }
        )
        .withColumn("verdict", verdict)
    )


def audit_settlements(catalog: DataFrame, reports: DataFrame) -> DataFrame:
    """Check that each event has exactly one winner, covering the final climate report's high."""
    official = reports.filter("is_finalized").selectExpr(
        "station_id", "summary_date AS event_date", "max_temp_f AS official_high_f"
    )
    won = F.col("won")
    ticker = F.col("market_ticker")
    covers_high = covers_temperature(F.col("official_high_f"))
    verdict = (
        F.when(F.count_if(won) == 0, "unsettled")
        .when(F.count_if(won) > 1, "several_winners")
        .when(F.col("official_high_f").isNull(), "no_report")
        .when(F.bool_or(won & covers_high), "match")
        .otherwise("mismatch")
    )
    return (
        catalog.join(official, STATION_EVENT_KEY, "left")
        .groupBy(*STATION_EVENT_KEY, "official_high_f")
        .agg(
            F.count_if(won).cast("int").alias("winners"),
            F.min(F.when(won, ticker)).alias("winning_ticker"),
            F.min(F.when(covers_high, ticker)).alias("expected_ticker"),
            verdict.alias("verdict"),
        )
    )


def find_mispricings(
    probabilities: DataFrame,
    bars: DataFrame,
    min_edge_cents: int = 10,
    max_quote_age: int = times.HOUR,
) -> DataFrame:
    """Find when the model gave buying YES or NO an edge, and each trade's profit before fees.

    Edges are scaled by ``samples`` so that comparisons use integer arithmetic.
    """
    quoted = asof_join_within(
        probabilities,
        candles.get_two_sided_quotes(bars).withColumn(
            "quoted_at", F.timestamp_seconds("bar_ts")
        ),
        keys=["market_ticker"],
        at="obs_ts",
        columns=["quoted_at", "yes_bid_cents", "yes_ask_cents"],
        max_age=max_quote_age,
    )
    bid = F.col("match.yes_bid_cents")
    ask = F.col("match.yes_ask_cents")
    samples = F.col("samples")
    scaled_fair_value = F.col("wins") * 100
    yes_edge = scaled_fair_value - ask * samples
    no_edge = bid * samples - scaled_fair_value
    edge = F.greatest(yes_edge, no_edge)
    is_yes_side = yes_edge >= no_edge
    cost = F.when(is_yes_side, ask).otherwise(100 - bid)
    return quoted.filter(edge >= min_edge_cents * samples).select(
        "market_ticker",
        "obs_ts",
        F.unix_seconds("match.quoted_at").alias("bar_ts"),
        F.when(is_yes_side, "yes").otherwise("no").alias("side"),
        cost.alias("cost_cents"),
        (edge / samples).alias("edge_cents"),
        ((F.col("won") == is_yes_side).cast("int") * 100 - cost).alias("profit_cents"),
    )


def compute_daily_pnl(signals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each station's daily P&L, buying one contract per :func:`find_mispricings` signal.

    Only settled contracts are included. The windows for cumulative profit and drawdown from its
    running peak are applied after aggregating to one row per day.
    """
    cumulative_window = cumulative_frame(
        Window.partitionBy("station_id").orderBy("event_date")
    )
    total = F.col("total_profit_cents")
    return (
        signals.filter("profit_cents IS NOT NULL")
        .join(catalog.select("market_ticker", *STATION_EVENT_KEY), "market_ticker")
        .groupBy(*STATION_EVENT_KEY)
        .agg(
            F.count("*").alias("trades"),
            F.count_if(F.col("profit_cents") > 0).alias("winning_trades"),
            F.sum("cost_cents").alias("staked_cents"),
            F.sum("profit_cents").alias("profit_cents"),
        )
        .withColumn("total_profit_cents", F.sum("profit_cents").over(cumulative_window))
        .withColumn(
            "drawdown_cents",
            F.greatest(F.max(total).over(cumulative_window), F.lit(0)) - total,
        )
    )


def bracket_decay(
    catalog: DataFrame, bars: DataFrame, worthless_cents: int = 5
) -> DataFrame:
    """Find when each losing contract's ask fell to ``worthless_cents`` or less and stayed there.

    Only events with exactly one winner are included. ``side`` is relative to the winning bracket.
    """
    winners = (
        catalog.filter("won")
        .groupBy(*STATION_EVENT_KEY)
        .agg(
            F.count("*").alias("winners"),
            F.max("low_f").alias("won_low"),
            F.max("high_f").alias("won_high"),
        )
        .filter("winners = 1")
    )
    asks = bars.filter("yes_ask_cents IS NOT NULL")
    bar_ts = F.col("bar_ts")
    last_above_threshold = asks.groupBy("market_ticker").agg(
        F.max(F.when(F.col("yes_ask_cents") > worthless_cents, bar_ts)).alias(
            "valued_ts"
        )
    )
    is_worthless = F.expr("valued_ts IS NULL OR bar_ts > valued_ts")
    decay_stats = (
        asks.join(last_above_threshold, "market_ticker")
        .groupBy("market_ticker")
        .agg(
            F.max("yes_ask_cents").alias("peak_ask_cents"),
            F.min(F.when(is_worthless, bar_ts)).alias("worthless_ts"),
        )
    )
    side = F.when(F.expr("high_f < won_low"), "below").when(
        F.expr("low_f > won_high"), "above"
    )
    return (
        candles.with_day_bounds(catalog.filter("NOT won"))
        .join(winners, STATION_EVENT_KEY)
        .join(decay_stats, "market_ticker", "left")
        .select(
            "market_ticker",
            *STATION_EVENT_KEY,
            side.otherwise("other").alias("side"),
            "peak_ask_cents",
            "worthless_ts",
            F.expr("worthless_ts - day_start_ts AS worthless_seconds"),
        )
    )


def _add_placeholder_bars(catalog: DataFrame, bars: DataFrame) -> DataFrame:
    """Append one null placeholder bar per contract.

    An inner join on the result keeps every contract and, unlike an outer join, lets Spark split
    a skewed contract's bars across several tasks.
    """
    return bars.unionByName(catalog.select("market_ticker"), allowMissingColumns=True)


def compute_alert_reactions(
    alerts: DataFrame, catalog: DataFrame, bars: DataFrame, horizon: int = times.HOUR
) -> DataFrame:
    """Measure the price move of the contract covering an alert's high within ``horizon`` seconds.

    The pre-alert price comes from an as-of join. The range join to later bars is bucketed by time,
    so each alert is joined only to the two buckets that its horizon can overlap.
    """
    alert_key = ["file_path", "market_ticker"]
    alert_contracts = (
        alerts.selectExpr(
            "file_path",
            "station_id",
            "day AS event_date",
            "reason",
            "sensor_high_f",
            "alerted_at",
        )
        .join(catalog, STATION_EVENT_KEY)
        .filter(covers_temperature(F.col("sensor_high_f")))
        .select(*alert_key, "reason", "alerted_at")
    )
    timestamped_bars = bars.withColumn("bar_at", times.from_epoch(F.col("bar_ts")))
    first_bucket = times.time_bucket("alerted_at", horizon)
    mid = candles.mid_price()
    reactions = (
        alert_contracts.withColumn(
            "slice_no", F.explode(F.array(first_bucket, first_bucket + 1))
        )
        .join(
            timestamped_bars.withColumn(
                "slice_no", times.time_bucket("bar_at", horizon)
            ),
            ["market_ticker", "slice_no"],
        )
        .filter((F.col("bar_ts") - F.unix_seconds("alerted_at")).between(1, horizon))
        .groupBy(*alert_key)
        .agg(
            F.max_by(mid, F.when(mid.isNotNull(), F.col("bar_ts"))).alias("mid_after"),
            F.sum("volume").alias("volume_after"),
        )
    )
    return (
        asof_join(
            alert_contracts,
            candles.get_two_sided_quotes(timestamped_bars),
            ["market_ticker"],
            "alerted_at",
            ["bar_at", "mid_cents"],
        )
        .join(reactions, alert_key, "left")
        .selectExpr(
            *alert_key,
            "reason",
            "match.mid_cents AS mid_before",
            "mid_after",
            "mid_after - match.mid_cents AS move_cents",
            "zeroifnull(volume_after) AS volume_after",
        )
    )


def select_complete_ladders(catalog: DataFrame) -> DataFrame:
    """Return the contracts of events whose brackets cover each integer temperature exactly once."""
    lower_bound = F.coalesce(F.col("low_f").cast("double"), F.lit(-inf))
    upper_bound = F.coalesce(F.col("high_f").cast("double") + 1, F.lit(inf))
    interval = F.struct(lower_bound.alias("low"), upper_bound.alias("beyond"))
    intervals = F.sort_array(
        F.collect_list(F.when(lower_bound < upper_bound, interval))
    )
    is_contiguous = F.array_append("rungs.low", inf) == F.array_prepend(
        "rungs.beyond", -inf
    )
    return (
        catalog.groupBy(*STATION_EVENT_KEY)
        .agg(
            intervals.alias("rungs"),
            F.bool_and("has_bracket").alias("has_brackets"),
            F.collect_list("market_ticker").alias("ladder"),
        )
        .filter(F.col("has_brackets") & is_contiguous)
        .select(*STATION_EVENT_KEY, F.explode("ladder").alias("market_ticker"))
    )


def find_basket_arbitrage(
    ladders: DataFrame, bars: DataFrame, max_quote_age: int = times.HOUR
) -> DataFrame:
    """Find when buying all YES or all NO in an event cost less than the guaranteed payout.

    At each of an event's bar timestamps, an as-of join looks up every contract's latest quote.
    """
    timestamped_bars = bars.join(ladders, "market_ticker").withColumn(
        "bar_at", times.from_epoch(F.col("bar_ts"))
    )
    bar_times = timestamped_bars.select(
        *STATION_EVENT_KEY, "bar_ts", "bar_at"
    ).distinct()
    quote_cols = ["bar_at", "yes_bid_cents", "yes_ask_cents"]
    latest_quotes = asof_join_within(
        bar_times.join(ladders, STATION_EVENT_KEY),
        timestamped_bars,
        ["market_ticker"],
        "bar_at",
        quote_cols,
        max_quote_age,
    )

    def aggregate_basket(side: str, price: Column, winner_count: Column) -> Column:
        cost = F.when(F.count(price) == F.count("*"), F.sum(price))
        return F.struct(
            F.lit(side).alias("side"),
            F.count("*").cast("int").alias("contracts"),
            cost.alias("cost_cents"),
            (100 * winner_count).cast("bigint").alias("payout_cents"),
            (100 * winner_count - cost).alias("profit_cents"),
            F.max(times.seconds_between("match.bar_at", "bar_at")).alias(
                "oldest_quote_seconds"
            ),
        )

    baskets = F.array(
        aggregate_basket("yes", F.col("match.yes_ask_cents"), F.lit(1)),
        aggregate_basket("no", 100 - F.col("match.yes_bid_cents"), F.count("*") - 1),
    )
    return (
        latest_quotes.groupBy(*STATION_EVENT_KEY, "bar_ts")
        .agg(baskets.alias("baskets"))
        .select(*STATION_EVENT_KEY, "bar_ts", F.inline("baskets"))
        .filter("profit_cents > 0")
    )


def find_eliminated_brackets(
    catalog: DataFrame, observed_temps: DataFrame, bars: DataFrame
) -> DataFrame:
    """Find contracts ruled out by an observed temperature and summarize their subsequent bids."""
    contract_cols = ["market_ticker", *STATION_EVENT_KEY, "won"]
    eliminated = (
        catalog.join(
            observed_temps.withColumnRenamed("local_date", "event_date"),
            STATION_EVENT_KEY,
        )
        .filter("degrees_f > high_f")
        .groupBy(*contract_cols)
        .agg(F.min("landed_at").alias("dead_at"))
    )
    is_stale_bid = F.expr("bar_ts > unix_seconds(dead_at) AND yes_bid_cents > 0")
    return (
        eliminated.join(_add_placeholder_bars(catalog, bars), "market_ticker")
        .groupBy(*contract_cols, "dead_at")
        .agg(
            F.count_if(is_stale_bid).alias("stale_bars"),
            F.max(F.when(is_stale_bid, F.col("yes_bid_cents"))).alias("max_bid_cents"),
            F.max(F.when(is_stale_bid, F.col("bar_ts"))).alias("last_stale_ts"),
        )
        .select(
            *contract_cols[:-1],
            "dead_at",
            "stale_bars",
            "max_bid_cents",
            "last_stale_ts",
            "won",
        )
    )


def compute_flow_bias(prices: DataFrame, bulletin_flows: DataFrame) -> DataFrame:
    """Compute win rate minus mean price by flow, strike type and hour; positive means underpriced.

    The flow comes from the event day's latest bulletin as of each hour.
    """
    matched = asof_join_within(
        prices.select(
            *STATION_EVENT_KEY,
            "hour_ts",
            "hour_local",
            "strike_type",
            "mid_cents",
            "won",
        ),
        bulletin_flows.withColumnRenamed("issue_date", "event_date"),
        keys=STATION_EVENT_KEY,
        at="hour_ts",
        columns=["issued_at", "bulletin_path", "flow"],
        max_age=25 * times.HOUR,
    )
    flow = F.coalesce("match.flow", F.lit("no_bulletin")).alias("flow")
    return (
        matched.groupBy(flow, "strike_type", "hour_local")
        .agg(
            F.count("*").alias("contract_hours"),
            F.avg("mid_cents").alias("mean_mid_cents"),
            (F.count_if("won") * 100 / F.count("*")).alias("win_percent"),
        )
        .withColumn("bias_cents", F.col("win_percent") - F.col("mean_mid_cents"))
    )
