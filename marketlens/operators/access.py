"""Row-level access by sector grants.

A login sees the bars of the sectors it holds a counting grant on: active,
not revoked, for that login compared ignoring case. Owner and admin roles
see everything. The grant check reduces to the set of allowed sector ids,
which is bounded by the number of sectors, so it is broadcast to a semi
(read) or anti (write) join. This filters data; it is not a security
boundary against someone who can read the files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.runtime import broadcast_if_small

PRIVILEGED_ROLES = ("owner", "admin")


def counting_grants(grants: DataFrame) -> DataFrame:
    """Grants that count: active and not revoked."""
    return grants.where(F.col("is_active") & F.col("revoked_at").isNull())


def _privileged(roles: Iterable[str] | None) -> bool:
    return any(r in PRIVILEGED_ROLES for r in (roles or ()))


def allowed_sectors(grants: DataFrame, login: str) -> DataFrame:
    """Distinct sector ids the login holds a counting grant on."""
    return (
        counting_grants(grants)
        .where(F.lower(F.col("login_name")) == F.lower(F.lit(login)))
        .select("sector_id")
        .distinct()
    )


def visible_rows(
    rows: DataFrame,
    symbols: DataFrame,
    grants: DataFrame,
    login: str,
    roles: Iterable[str] | None = None,
    key: str = "symbol_id",
) -> DataFrame:
    """Those of ``rows`` whose symbol (``key``) is in a sector that the login holds
    a counting grant on. The symbol's own status plays no part."""
    if _privileged(roles):
        return rows
    allowed = symbols.select(F.col("symbol_id").alias(key), "sector_id").join(
        F.broadcast(allowed_sectors(grants, login)), "sector_id", "left_semi"
    )
    return rows.join(broadcast_if_small(allowed.select(key)), key, "left_semi").select(*rows.columns)


def visible_prices(
    bars: DataFrame,
    symbols: DataFrame,
    grants: DataFrame,
    login: str,
    roles: Iterable[str] | None = None,
) -> DataFrame:
    """The stored bars (active or not) the login may read."""
    bars = bars.select("price_id", "symbol_id", "symbol_code", "price_date", "close_price", "is_active")
    return visible_rows(bars, symbols, grants, login, roles)


def blocked_feature_writes(
    facts: DataFrame,
    symbols: DataFrame,
    grants: DataFrame,
    login: str,
    roles: Iterable[str] | None = None,
) -> DataFrame:
    """Incoming feature facts that the login may not write: exactly those that
    ``visible_rows`` hides from it. ``sector_id`` is null for unlisted symbols."""
    of_symbol = broadcast_if_small(symbols.select(F.col("symbol_id").alias("symbol_key"), "sector_id"))
    keyed = facts.select("symbol_key", "symbol_code", "price_date").join(of_symbol, "symbol_key", "left")
    if _privileged(roles):
        keyed = keyed.where(F.lit(False))
    return keyed.join(F.broadcast(allowed_sectors(grants, login)), "sector_id", "left_anti").select(
        "symbol_key", "symbol_code", "price_date", "sector_id"
    )


def blocked_writes(
    incoming: DataFrame,
    symbols: DataFrame,
    grants: DataFrame,
    login: str,
    roles: Iterable[str] | None = None,
) -> DataFrame:
    """Incoming bars of listed symbols whose sector the login holds no
    counting grant on; an empty result lets the write proceed."""
    keyed = incoming.select("symbol_code", "price_date").join(
        broadcast_if_small(symbols.select("symbol_code", "sector_id")), "symbol_code"
    )
    if _privileged(roles):
        return keyed.where(F.lit(False)).select("symbol_code", "price_date", "sector_id")
    return keyed.join(
        F.broadcast(allowed_sectors(grants, login)), "sector_id", "left_anti"
    ).select("symbol_code", "price_date", "sector_id")


def refuse_blocked(blocked: DataFrame) -> None:
    """Raise when any incoming row is blocked, so the write is refused whole."""
    first = blocked.limit(1).collect()
    if first:
        raise PermissionError(
            f"write refused: {first[0]['symbol_code']} on {first[0]['price_date']} "
            f"is in sector {first[0]['sector_id']}, which the login may not write"
        )


def effective_grants(
    grants: DataFrame, sectors: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Per (lower-cased login, sector) with a counting grant: the sector code
    and how many listed symbols (any status) the grant opens."""
    pairs = (
        counting_grants(grants)
        .select(F.lower("login_name").alias("login"), "sector_id")
        .distinct()
    )
    per_sector = symbols.groupBy("sector_id").agg(F.count(F.lit(1)).alias("symbol_count"))
    return (
        pairs.join(F.broadcast(sectors.select("sector_id", "sector_code")), "sector_id", "left")
        .join(per_sector, "sector_id", "left")
        .select(
            "login",
            "sector_id",
            "sector_code",
            F.coalesce(F.col("symbol_count"), F.lit(0)).cast("bigint").alias("symbol_count"),
        )
    )
