"""What was known when: versions of landed bars, deliveries, and missing days.

A landed bar is new, corrected or repeated, depending on the valid row that
landed before it for the same symbol and date. All of it comes from one window
over a bar's landings, so the work spreads over symbols and dates, also for a
ticker that every delivery sends again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.indicators import FEATURE_COLUMNS, RECENT_CLOSES, last_bar_indicators, macd_weights
from marketlens.operators.staging import PRICES, typed_landing, valid_landing
from marketlens.runtime import broadcast_if_small

BAR = ("symbol_code", "price_date")
INDICATORS = tuple(c for c in FEATURE_COLUMNS if c != "target_next_day_up")
# Bars before the first wanted one: 20 times the longest exponential span, and the longest window.
WARMUP_BARS = 20 * (26 + 1) + 50
BLOCK_BARS = 1024
VERSION_COLUMNS = (*BAR, "version", *PRICES, "volume", "batch_id", "known_from", "known_to")


def landing_order():
    """Each bar's landings as they arrived."""
    return Window.partitionBy(*BAR).orderBy("landed_at", "landing_id")


def landing_kind():
    """``new`` for a bar's first valid landing, ``corrected`` where close or
    volume differ from the landing before, else ``repeated``."""
    before = F.lag(F.struct("close_price", "volume")).over(landing_order())
    return F.when(before.isNull(), "new").when(before != F.struct("close_price", "volume"), "corrected").otherwise("repeated")


def _versions(rows: DataFrame) -> DataFrame:
    """Landings with ``first``, the number of their bar's first version, as versions."""
    starts = rows.withColumn("_kind", landing_kind()).where("_kind != 'repeated'")
    place = F.row_number().over(landing_order()) - 1
    return starts.withColumns({
        "version": (F.max("first").over(Window.partitionBy(*BAR)) + place).cast("long"),
        "known_from": F.col("landed_at"),
        "known_to": F.lead("landed_at").over(landing_order()),
    }).select(*VERSION_COLUMNS)


def bar_versions(landing: DataFrame) -> DataFrame:
    """Every version of every valid landed bar and the time it was known.

    A version starts with a bar's first landing and with each that changes its
    close or volume; a change of open, high or low alone starts none. It is known
    from its landing until the next version's; the newest has no end.
    """
    return _versions(valid_landing(landing).withColumn("first", F.lit(1)))


def add_versions(versions: DataFrame, landing: DataFrame) -> DataFrame:
    """``versions`` with deliveries that landed after all of theirs.

    Closed versions stay as they are, and of the open ones only those are read
    against the new landings whose bars landed again.
    """
    later = valid_landing(landing).select(*BAR, *PRICES, "volume", "batch_id", "landed_at", "landing_id", F.lit(1).alias("first"))
    again = later.select(*BAR).distinct()
    opened = versions.where("known_to is null")
    known = opened.join(again, list(BAR), "left_semi").select(
        *BAR, *PRICES, "volume", "batch_id", F.col("known_from").alias("landed_at"),
        F.lit(-1).cast("long").alias("landing_id"), F.col("version").alias("first"),
    )
    untouched = opened.join(again, list(BAR), "left_anti").unionByName(versions.where("known_to is not null"))
    return untouched.select(*VERSION_COLUMNS).unionByName(_versions(known.unionByName(later)))


def bars_as_of(versions: DataFrame, when) -> DataFrame:
    """One row per bar known at ``when``, with the values it had then."""
    when = F.lit(when).cast("timestamp_ntz")
    return versions.where((F.col("known_from") <= when) & (F.col("known_to").isNull() | (F.col("known_to") > when)))


def delivery_report(landing: DataFrame, symbols: DataFrame) -> DataFrame:
    """One row per delivery: its rows by kind, its newest date and the active
    symbols that the delivery before it had and it lacks.

    Deliveries are numbered by their first landing; there is one row for each in
    that window. A symbol fell silent where its next delivery isn't the next one.
    """
    typed = typed_landing(landing).select("batch_id", "landed_at", "landing_id", *BAR, "close_price", "volume", "valid")
    batches = typed.groupBy("batch_id").agg(
        F.min("landed_at").alias("first_landed_at"), F.count("*").alias("landed_rows"),
        F.count_if(~F.col("valid")).alias("rejected_rows"), F.max(F.when(F.col("valid"), F.col("price_date"))).alias("latest_date"),
    )
    in_order = Window.orderBy("first_landed_at", "batch_id")
    batches = batches.withColumn("number", F.row_number().over(in_order))
    valid = valid_landing(landing)
    kinds = valid.select("batch_id", landing_kind().alias("kind")).groupBy("batch_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"{kind}_bars") for kind in ("new", "corrected", "repeated")]
    )
    active = symbols.where("is_active").select("symbol_code").distinct()
    sent = (
        valid.select("batch_id", "symbol_code").distinct()
        .join(broadcast_if_small(active), "symbol_code", "left_semi")
        .join(F.broadcast(batches.select("batch_id", "number")), "batch_id")
    )
    following = F.lead("number").over(Window.partitionBy("symbol_code").orderBy("number"))
    silent = (
        sent.withColumn("following", following).where("following is null or following > number + 1")
        .groupBy((F.col("number") + 1).alias("number")).agg(F.sort_array(F.collect_list("symbol_code")).alias("silent_symbols"))
    )
    none = F.lit(0).cast("long")
    return batches.join(kinds, "batch_id", "left").join(silent, "number", "left").select(
        "batch_id", "first_landed_at", "landed_rows", "rejected_rows",
        *[F.coalesce(f"{kind}_bars", none).alias(f"{kind}_bars") for kind in ("new", "corrected", "repeated")],
        "latest_date", F.coalesce("silent_symbols", F.array().cast("array<string>")).alias("silent_symbols"),
    )


def missing_bars(bars: DataFrame, staged: DataFrame) -> DataFrame:
    """Each symbol's runs of trading days without an active bar, between its
    first and last one, and how many of those days ``staged`` bars could fill.

    A trading day is a date with any active bar. The days are numbered (a table
    bounded by the calendar), so a run shows as a jump between two neighbouring
    bars' numbers, and weekends don't break it.
    """
    active = bars.where("is_active").select(*BAR).distinct()
    days = active.select("price_date").distinct().withColumn("day", F.row_number().over(Window.orderBy("price_date")))
    numbered = active.join(F.broadcast(days), "price_date")
    before = F.lag("day").over(Window.partitionBy("symbol_code").orderBy("day"))
    gaps = numbered.select("symbol_code", (before + 1).alias("first"), (F.col("day") - 1).alias("last")).where("first <= last")
    landed = staged.select(*BAR).distinct().withColumn("landed", F.lit(1))
    each = gaps.select("*", F.explode(F.sequence("first", "last")).alias("day")).join(F.broadcast(days), "day")
    return each.join(landed, list(BAR), "left").groupBy("symbol_code", "first").agg(
        F.min("price_date").alias("first_missing"), F.max("price_date").alias("last_missing"),
        F.count("*").alias("missing_days"), F.count("landed").alias("fillable_days"),
    ).drop("first")


def arrival_blocks(landing: DataFrame) -> DataFrame:
    """Versions of landed bars in blocks of each symbol's dates, every block with
    all that the indicators of its own bars may see.

    ``known_at`` is set on the first version of a block's own bars. A bar is
    settled if it had landed before any newer one became known, so all newer bars
    see it. A block ends after ``BLOCK_BARS`` settled bars and also holds the
    bars since the last ``WARMUP_BARS`` settled ones before it, so each version is
    in few blocks, however often bars are corrected. Versions that no bar of the
    block can see are left out.
    """
    batches = landing.groupBy(F.col("batch_id").alias("batch")).agg(F.max("landed_at").alias("landed_whole"))
    first = F.col("version") == 1
    versions = bar_versions(landing).join(F.broadcast(batches), F.col("batch_id").eqNullSafe(F.col("batch"))).select(
        *BAR, "version", "close_price", "known_from", "known_to", F.when(first, F.col("landed_whole")).alias("known_at")
    )
    by_symbol = Window.partitionBy("symbol_code")
    newer = by_symbol.orderBy(F.desc("price_date"), "version").rowsBetween(Window.unboundedPreceding, -1)
    older = by_symbol.orderBy("price_date", "version").rowsBetween(Window.unboundedPreceding, 0)
    next_known = F.min("known_at").over(newer)
    settled = first & (next_known.isNull() | (F.col("known_from") <= next_known))
    placed = versions.withColumn("settled", settled.cast("int")).withColumn("place", F.sum("settled").over(older))
    own = F.floor(F.col("place") / BLOCK_BARS)
    last = F.floor((F.col("place") + WARMUP_BARS) / BLOCK_BARS)
    dealt = placed.withColumn("own", own).withColumn("block", F.explode(F.sequence("own", last)))
    dealt = dealt.withColumn("known_at", F.when(F.col("block") == F.col("own"), F.col("known_at")))
    block = Window.partitionBy("symbol_code", "block")
    dealt = dealt.withColumns({"begin": F.min("known_at").over(block), "end": F.max("known_at").over(block)})
    seen = (F.col("known_from") <= F.col("end")) & (F.col("known_to").isNull() | (F.col("known_to") > F.col("begin")))
    return dealt.where(F.col("known_at").isNotNull() | seen).select(
        *BAR, "block", "version", (F.col("close_price") * 10_000).cast("long").alias("units"), "known_from", "known_at"
    )


def _on_arrival(rows: pa.Table) -> pa.Table:
    """Indicators of a block's own bars: its versions land in the order of time,
    and each bar is computed from the closes known when it arrived."""
    landed_at = rows["known_from"].cast(pa.int64()).to_numpy()
    order = np.lexsort((rows["version"].to_numpy(), landed_at))
    rows, landed_at = rows.take(order), landed_at[order]
    days, day = np.unique(rows["price_date"].cast(pa.int32()).to_numpy(), return_inverse=True)
    units = rows["units"].to_numpy().astype(float)
    own = np.flatnonzero(rows["known_at"].is_valid().to_numpy())
    known_at = rows["known_at"].take(own).cast(pa.int64()).to_numpy()
    by_time = np.argsort(known_at, kind="stable")
    own, known_at = own[by_time], known_at[by_time]
    moments, begin = np.unique(known_at, return_index=True)
    landed = np.searchsorted(landed_at, moments, side="right")
    # Arrivals share a state of the closes until a version lands that is not newer than all of their bars.
    oldest_landed = np.minimum.reduceat(np.append(day, len(days)), [0, *landed[:-1]])
    newest_own = np.maximum.accumulate(np.maximum.reduceat(day[own], begin))
    first = np.flatnonzero(np.append(True, oldest_landed[1:] <= newest_own[:-1]))
    begin, landed = begin[first], landed[[*(first[1:] - 1), -1]]

    weights, span = np.ascontiguousarray(macd_weights(WARMUP_BARS)), np.arange(WARMUP_BARS)
    close, known = np.zeros(len(days)), np.zeros(len(days), bool)
    recent, bars, macd = np.empty((len(own), RECENT_CLOSES)), np.empty(len(own), int), np.empty((len(own), 2))
    done = 0
    for start, end, until in zip(begin, [*begin[1:], len(own)], landed, strict=True):
        close[day[done:until]] = units[done:until]  # of several versions the last one stays
        known[day[done:until]] = True
        done = until
        places = np.flatnonzero(known)
        series = np.concatenate([np.full(WARMUP_BARS, close[places[0]]), close[places]])
        for at in range(start, end, BLOCK_BARS):
            some = slice(at, min(at + BLOCK_BARS, end))
            count = np.searchsorted(places, day[own[some]], side="right")
            window = series[count[:, None] + span]
            recent[some], bars[some] = window[:, -RECENT_CLOSES:], count
            macd[some] = (window - window[:, -1:]) @ weights / 1e4
    found = last_bar_indicators(recent, bars) | {"macd": macd[:, 0], "macd_signal": macd[:, 1]}
    out = rows.take(own).select([*BAR, "known_at"]).append_column("close_price", pa.array(recent[:, -1] / 1e4))
    for name in INDICATORS:
        out = out.append_column(name, pa.array(found[name], from_pandas=True))
    return out


def point_in_time_features(landing: DataFrame) -> DataFrame:
    """Every landed bar's indicators as they stood when the bar first arrived.

    A bar is known once the batch of its first valid row has landed whole
    (``known_at``). Its indicators see the prices of that moment, so corrections
    and late bars that landed afterwards never change them. They are defined as in
    ``feature_table``, over that history alone.

    Each bar is computed once, from its last ``WARMUP_BARS`` closes, so the work
    grows with the bars and their versions and not with the deliveries.
    """
    columns = ", ".join(f"{c} double" for c in ("close_price", *INDICATORS))
    return arrival_blocks(landing).groupBy("symbol_code", "block").applyInArrow(
        _on_arrival, f"symbol_code string, price_date date, known_at timestamp_ntz, {columns}"
    )
