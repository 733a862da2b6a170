"""Pattern forecasts over the tick topic.

For each instrument, a firing tick looks back over a history of recent prices,
takes its latest P prices as the query shape, scores every earlier stretch of P
prices in that history by Pearson correlation, keeps those at or above the
threshold T, and reports what the price did H positions after each match.

Two history policies run on the tick topic:

* live (``forecast_ticks``): every S-th tick of an instrument fires; its history is
  the usable prices among its last N ticks, so ticks without a usable price still
  take a slot, and partial histories fire too;
* full buffer (``forecast_full_history``): every usable price fires once the
  instrument has N+1 of them; its history is the last N+1 usable prices.

Ticks are ordered by ``(partition, offset)`` within an instrument. Positions are
numbered by ``number_rows``, which never puts a whole instrument into one task. Forecasts
and matches come from blocks of positions (``shapecast.operators.products``); the job that returns every
pair scores them by the blocked band join in ``correlate_series``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapecast.functions.ticks import utf16_length, with_tick_fields
from shapecast.plans.staging import materialize, spread_input
from shapecast.operators.matching import check_params, correlate_series, pattern_features, pearson, reaches, summarize
from shapecast.operators.products import match_firings, summarize_firings, tally_firings
from shapecast.operators.sequence import DEFAULT_BLOCK, DEFAULT_BUCKET, horizon_outcomes, number_rows, outcome_columns, subsequences

SUMMARY_COLUMNS = ["n_matches", "pct_up", "pct_down", "avg_up", "avg_down"]


@dataclass(frozen=True)
class ForecastConfig:
    """History length N, step S, pattern length P, horizon H and threshold T."""

    history: int = 2000
    step: int = 1
    pattern: int = 10
    horizon: int = 5
    threshold: float = 0.7

    def __post_init__(self) -> None:
        check_params(self.history, self.step, self.pattern, self.horizon, self.threshold)


def parse_tick_topic(raw: DataFrame) -> DataFrame:
    """Raw topic rows to ``partition, offset, ts, value, stock_id, price, reason``."""
    records = raw.select("partition", "offset", F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value"))
    return with_tick_fields(records, "value")


def typed_ticks(raw: DataFrame) -> DataFrame:
    """The parsed topic without payload text, written once and reused.

    ``length`` is the payload's length in UTF-16 code units; records whose payload
    is one JSON object (``is_object``) are exactly the non-empty decoded envelopes.

    Filters on parsed fields would otherwise be pushed below the parse and make
    Spark parse each payload once per condition.
    """
    parsed = parse_tick_topic(spread_input(raw))
    return materialize(
        parsed.select("partition", "offset", "ts", "stock_id", "price", "is_object", "reason", utf16_length(F.col("value")).alias("length"))
    )


def ticks_once(raw: DataFrame) -> DataFrame:
    """The parsed topic without payload text, for jobs that read it in one branch only.

    Nothing is written. The one-element array keeps later filters above the parse.
    """
    fields = ["partition", "offset", "ts", "stock_id", "price", "is_object", "reason"]
    return parse_tick_topic(spread_input(raw)).select(F.inline(F.array(F.struct(*fields))))


def instrument_ticks(raw: DataFrame, others: bool = False) -> DataFrame:
    """The ticks of all instruments with their usable price or null.

    A tick is a record whose payload is a JSON object with a non-empty string ``StockID``.
    With ``others``, all other records are there too, with a null ``stock_id``.
    """
    parsed = parse_tick_topic(spread_input(raw)).select("stock_id", "partition", "offset", "price")
    is_tick = F.col("stock_id").isNotNull() & (F.col("stock_id") != "")
    return parsed.withColumn("stock_id", F.when(is_tick, F.col("stock_id"))) if others else parsed.filter(is_tick)


def number_ticks(raw: DataFrame, bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """The ticks of each instrument with ``slot`` (tick rank) and ``pos`` (usable-price rank).

    ``pos`` counts the usable prices up to and including the tick.
    """
    numbered = number_rows(
        materialize(instrument_ticks(raw)),
        group=["stock_id"],
        order=["partition", "offset"],
        bucket=[F.col("partition"), F.floor(F.col("offset") / bucket)],
        rank="slot",
        counters={"pos": F.col("price").isNotNull()},
    )
    return materialize(numbered)


def usable_prices(numbered: DataFrame) -> DataFrame:
    """One row per usable price: instrument, position, price and its tick."""
    return numbered.filter(F.col("price").isNotNull()).select("stock_id", "pos", "price", "slot", "partition", "offset")


def tick_patterns(numbered: DataFrame, cfg: ForecastConfig, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Patterns of P usable prices per instrument, with the price H positions ahead."""
    block = max(block, cfg.pattern, cfg.horizon + 1)
    pats = subsequences(
        usable_prices(numbered),
        ["stock_id"],
        "pos",
        "price",
        cfg.pattern,
        cfg.horizon,
        carry=["partition", "offset"],
        lag_carry=["slot"],
        block=block,
    )
    return materialize(pats.withColumn("first_pos", F.col("pos") - (cfg.pattern - 1)))


def live_firings(numbered: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Every S-th tick of an instrument, with its query position and history floor.

    A candidate belongs to the history when its oldest price sits in one of the last
    N slots, that is when its first slot is above ``slot - N``.
    """
    fired = numbered.filter(F.col("slot") % cfg.step == 0)
    return fired.select("stock_id", "partition", "offset", "slot", "pos", (F.col("slot") - cfg.history).alias("floor"))


def live_pairs(raw: DataFrame, cfg: ForecastConfig, at_least: float | None = None) -> DataFrame:
    """The scored (firing, candidate) pairs of the live policy: all, or those with r of ``at_least`` so much."""
    numbered = number_ticks(raw)
    ids = ["partition", "offset"]
    if at_least is not None:
        return match_firings(
            live_firings(numbered, cfg), usable_prices(numbered), ["stock_id"], cfg.pattern, cfg.horizon,
            max_history=cfg.history, start_key="slot", ids=ids, threshold=at_least,
        )
    return correlate_series(
        live_firings(numbered, cfg), usable_prices(numbered), ["stock_id"], cfg.pattern, cfg.horizon,
        max_history=cfg.history, start_key="slot", ids=ids,
    )


def pattern_correlations(raw: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Every firing's query scored against every candidate of its history."""
    pairs = live_pairs(raw, cfg)
    return pairs.select("stock_id", "partition", "offset", "query_end", "cand_end", "r")


def pattern_matches(raw: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Candidates with r >= T and the direction and size of the move H ahead."""
    pairs = live_pairs(raw, cfg, cfg.threshold)
    return pairs.select("stock_id", "partition", "offset", "cand_end", "r", "direction", "change")


def forecast_ticks(raw: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """The flagship forecast: one summary row per live firing with a match."""
    numbered = number_ticks(raw)
    return summarize_firings(
        live_firings(numbered, cfg), usable_prices(numbered), ["stock_id"], cfg.pattern, cfg.horizon,
        max_history=cfg.history, start_key="slot", ids=["partition", "offset"], threshold=cfg.threshold,
    )


def full_firings(numbered: DataFrame, history: int) -> DataFrame:
    """Usable prices at position N+1 or later; the history is positions pos-N .. pos."""
    usable = numbered.filter(F.col("price").isNotNull() & (F.col("pos") >= history + 1))
    return usable.select("stock_id", "partition", "offset", "pos", (F.col("pos") - history - 1).alias("floor"))


def forecast_full_history(raw: DataFrame, cfg: ForecastConfig = ForecastConfig(history=200)) -> DataFrame:
    """The full-buffer policy: per instrument, score only histories of N+1 usable prices."""
    numbered = number_ticks(raw)
    return summarize_firings(
        full_firings(numbered, cfg.history), usable_prices(numbered), ["stock_id"], cfg.pattern, cfg.horizon,
        max_history=cfg.history + 1, start_key="pos", ids=["partition", "offset"], threshold=cfg.threshold,
    )


def history_sizes(numbered: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Per live firing, the number of usable prices among its last N ticks.

    That is ``pos`` minus the usable count N slots earlier, found by an equi-join
    on ``(instrument, slot)``, which spreads a hot instrument over many tasks.
    """
    fired = live_firings(numbered, cfg)
    earlier = numbered.select("stock_id", (F.col("slot") + cfg.history).alias("slot"), F.col("pos").alias("_lo"))
    joined = fired.join(earlier, on=["stock_id", "slot"], how="left")
    return joined.select("stock_id", "slot", "partition", "offset", (F.col("pos") - F.coalesce("_lo", F.lit(0))).alias("n_usable"))


def firing_emit_flags(raw: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Every live firing, its usable history size, match count and whether it emits."""
    numbered = number_ticks(raw)
    counts = summarize_firings(
        live_firings(numbered, cfg), usable_prices(numbered), ["stock_id"], cfg.pattern, cfg.horizon,
        max_history=cfg.history, start_key="slot", ids=["slot"], threshold=cfg.threshold,
    ).select("stock_id", "slot", "n_matches")
    out = history_sizes(numbered, cfg).join(counts, on=["stock_id", "slot"], how="left")
    n = F.coalesce(F.col("n_matches"), F.lit(0)).cast("long")
    return out.select("stock_id", "partition", "offset", "n_usable", n.alias("n_matches"), (n > 0).alias("emitted"))


def forecast_threshold_sweep(raw: DataFrame, thresholds=(0.5, 0.7, 0.9, 0.95), cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Per instrument and threshold: firings with a match and total matches.

    The pairs are scored once for all thresholds.
    """
    for t in thresholds:
        ForecastConfig(cfg.history, cfg.step, cfg.pattern, cfg.horizon, t)
    numbered = number_ticks(raw)
    tallies = tally_firings(
        live_firings(numbered, cfg), usable_prices(numbered), ["stock_id"], cfg.pattern, [cfg.horizon],
        max_history=cfg.history, start_key="slot", ids=[], thresholds=thresholds,
    )
    totals = tallies.groupBy("stock_id", "threshold").agg(F.count(F.lit(1)).alias("n_forecasts"), F.sum("n_matches").alias("total_matches"))
    grid = instruments(numbered).select("stock_id", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    out = grid.join(totals, on=["stock_id", "threshold"], how="left")
    return out.select(
        "stock_id",
        "threshold",
        F.coalesce("n_forecasts", F.lit(0)).cast("long").alias("n_forecasts"),
        F.coalesce("total_matches", F.lit(0)).cast("long").alias("total_matches"),
    )


def instruments(numbered: DataFrame) -> DataFrame:
    """Distinct instruments with at least one tick, from numbered ticks."""
    return numbered.select("stock_id").distinct()


def forecast_config_grid(raw: DataFrame, patterns=(5, 10, 20), horizons=(1, 5, 10), history: int = 2000, threshold: float = 0.7) -> DataFrame:
    """Per instrument and (P, H): firings with a match, total matches, mean percent up.

    A horizon only shortens the history and changes the outcome, so the pairs of a pattern
    length are scored once for every horizon.
    """
    for p in patterns:
        for h in horizons:
            ForecastConfig(history, 1, p, h, threshold)
    numbered = number_ticks(raw)
    firings, prices = live_firings(numbered, ForecastConfig(history)), usable_prices(numbered)
    parts = []
    for p in patterns:
        tallies = tally_firings(firings, prices, ["stock_id"], p, horizons, max_history=history, start_key="slot", ids=[], thresholds=[threshold])
        totals = tallies.groupBy("stock_id", F.lit(p).alias("p"), F.col("horizon").cast("int").alias("h")).agg(
            F.count(F.lit(1)).alias("n_forecasts"),
            F.sum("n_matches").alias("total_matches"),
            F.avg(F.col("n_up") * 100.0 / F.col("n_matches")).alias("mean_pct_up"),
        )
        parts.append(totals)
    results = reduce(DataFrame.unionByName, parts)
    settings = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(h).alias("h")) for p in patterns for h in horizons])
    grid = instruments(numbered).select("stock_id", F.explode(settings).alias("s")).select("stock_id", "s.p", "s.h")
    out = grid.join(results, on=["stock_id", "p", "h"], how="left")
    return out.select(
        "stock_id",
        "p",
        "h",
        F.coalesce("n_forecasts", F.lit(0)).cast("long").alias("n_forecasts"),
        F.coalesce("total_matches", F.lit(0)).cast("long").alias("total_matches"),
        F.when(F.col("n_forecasts") > 0, F.col("mean_pct_up")).alias("mean_pct_up"),
    )


def forecast_hit_rates(raw: DataFrame, thresholds=(0.5, 0.7, 0.9, 0.95), cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Per instrument and threshold: how often the favoured direction matched the move H prices later.

    A forecast is scored when more of its matches rose than fell, or the reverse, and H
    usable prices have followed. The pairs are scored once for all thresholds.
    """
    numbered = number_ticks(raw)
    tallies = tally_firings(
        live_firings(numbered, cfg), usable_prices(numbered), ["stock_id"], cfg.pattern, [cfg.horizon],
        max_history=cfg.history, start_key="slot", ids=["pos"], thresholds=thresholds,
    )
    outcomes = horizon_outcomes(usable_prices(numbered), ["stock_id"], "pos", "price", cfg.horizon).select(
        "stock_id", "pos", F.col("direction").alias("actual")
    )
    scored = tallies.join(outcomes, ["stock_id", "pos"], "left")
    favoured = F.when(F.col("n_up") > F.col("n_down"), "up").when(F.col("n_up") < F.col("n_down"), "down")
    totals = scored.groupBy("stock_id", "threshold").agg(
        F.count(F.lit(1)).alias("n_forecasts"),
        F.count_if(favoured.isNotNull() & F.col("actual").isNotNull()).alias("n_scored"),
        F.count_if(favoured == F.col("actual")).alias("n_hits"),
    )
    grid = instruments(numbered).select("stock_id", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    out = grid.join(totals, ["stock_id", "threshold"], "left").fillna(0, ["n_forecasts", "n_scored", "n_hits"])
    return out.withColumn("hit_rate", F.when(F.col("n_scored") > 0, F.col("n_hits") / F.col("n_scored")))


def forecast_backtest(raw: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """``forecast_hit_rates`` at one threshold, for the instruments with a forecast."""
    return forecast_hit_rates(raw, (cfg.threshold,), cfg).filter("n_forecasts > 0").drop("threshold")


def search_shape(raw: DataFrame, instrument: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Per other instrument, what followed wherever its prices had the shape of ``instrument``'s last P prices.

    Every stretch of P usable prices with one H positions later is compared, over whole series.
    Only the P prices of the shape reach the driver; with fewer there are no rows.
    """
    pats = tick_patterns(number_ticks(raw), cfg)
    named = F.col("stock_id") == instrument
    shape = pattern_features(pats.filter(named).orderBy(F.desc("pos")).limit(1), cfg.pattern, "q").first()
    if shape is None:
        return summarize(pats.limit(0).select("stock_id", F.lit("up").alias("direction"), F.lit(0.0).alias("change")), ["stock_id"])
    others = pattern_features(pats.filter(~named & F.col("ahead").isNotNull()), cfg.pattern, "c")
    products = [F.col(f"cd{j}") * shape[f"qd{j}"] for j in range(1, cfg.pattern + 1)]
    r = pearson(products, F.col("cnorm") * shape["qnorm"], F.col("cflat") | F.lit(shape["qflat"]))
    direction, change = outcome_columns(F.col(f"x{cfg.pattern}"), F.col("ahead"))
    matches = others.select("stock_id", r.alias("r"), direction.alias("direction"), change.alias("change")).filter(reaches(cfg.threshold))
    return summarize(matches, ["stock_id"])
