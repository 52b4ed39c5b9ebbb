"""Nearest churned customer for every active customer (look-alikes of past churners).

Points live in a 3-D standardized space of tenure, monthly charge and service
count.  Tenure and service count are whole numbers, so each distinct
(tenure, services) pair is a cell whose points differ only in charge.  For an
active point, every cell within ``tenure_reach`` tenure steps and
``service_reach`` service steps is probed; inside a cell the nearest churned
points by charge are the previous and next ones in charge order, found with
the hot-key-safe neighbour lookup (a busy cell is split into charge bands).
A churned point in an unprobed cell is at least ``bound`` away, so a best
distance within the bound is exact; points above it are searched again with a
wider reach.  Work is proportional to distinct points times probed cells,
never to pairs of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.models import standardized
from churnwise.operators.sequence import neighbours
from churnwise.session import checkpoint_root

T, S, M = "tenure_months", "total_services_subscribed", "monthly_charges"
ZT, ZM, ZS = f"z_{T}", f"z_{M}", f"z_{S}"


def _search(active_pts: DataFrame, churned_pts: DataFrame, tenure_reach: int, service_reach: int) -> DataFrame:
    """Best churned point per active point among the probed cells: (t, s, m, distance, neighbour id)."""
    around = active_pts.withColumn("dt", F.explode(F.sequence(F.lit(-tenure_reach), F.lit(tenure_reach))))
    around = around.withColumn("ds", F.explode(F.sequence(F.lit(-service_reach), F.lit(service_reach))))
    cells = churned_pts.select(F.col(T).alias("ct"), F.col(S).alias("cs")).distinct()
    around = around.withColumns({"ct": F.col(T) + F.col("dt"), "cs": F.col(S) + F.col("ds")}).join(cells, ["ct", "cs"], "left_semi")
    probes = around.select(
        "ct",
        "cs",
        F.col(M).alias("key_m"),
        F.lit(0).alias("kind"),
        F.xxhash64(T, S, M, "dt", "ds").alias("rid"),
        F.struct(T, S, M, ZT, ZM, ZS).alias("probe"),
        F.lit(None).cast("struct<nid:string,zt:double,zm:double,zs:double>").alias("cand"),
    )
    cands = churned_pts.select(
        F.col(T).alias("ct"),
        F.col(S).alias("cs"),
        F.col(M).alias("key_m"),
        F.lit(1).alias("kind"),
        F.xxhash64(T, S, M).alias("rid"),
        F.lit(None).cast(probes.schema["probe"].dataType).alias("probe"),
        F.struct(F.col("nid"), F.col(ZT).alias("zt"), F.col(ZM).alias("zm"), F.col(ZS).alias("zs")).alias("cand"),
    )
    both = probes.unionByName(cands).withColumn("cell", F.struct("ct", "cs"))
    band = F.floor(F.col("key_m")).cast("long")
    order = ["key_m", "kind", "rid"]
    is_cand = F.col("kind") == 1
    probed = neighbours(both, "cell", order, band, F.col("cand"), "prev_c", "next_c", candidate=is_cand).filter(
        F.col("kind") == 0
    )

    def dist(c: str):
        return F.sqrt(
            F.pow(F.col(f"probe.{ZT}") - F.col(f"{c}.zt"), 2)
            + F.pow(F.col(f"probe.{ZM}") - F.col(f"{c}.zm"), 2)
            + F.pow(F.col(f"probe.{ZS}") - F.col(f"{c}.zs"), 2)
        )

    options = F.array(
        F.when(F.col("prev_c").isNotNull(), F.struct(dist("prev_c").alias("d"), F.col("prev_c.nid").alias("nid"))),
        F.when(F.col("next_c").isNotNull(), F.struct(dist("next_c").alias("d"), F.col("next_c.nid").alias("nid"))),
    )
    cands_per_probe = probed.select(
        F.col(f"probe.{T}").alias(T), F.col(f"probe.{S}").alias(S), F.col(f"probe.{M}").alias(M),
        F.explode(F.filter(options, lambda x: x.isNotNull())).alias("o"),
    )
    return cands_per_probe.groupBy(T, S, M).agg(F.min(F.struct("o.d", "o.nid")).alias("best")).select(
        T, S, M, F.col("best.d").alias("distance"), F.col("best.nid").alias("neighbour_customer_id")
    )


def lookalike_targets(dim: DataFrame, tenure_reach: int = 3, service_reach: int = 1) -> DataFrame:
    """For each active customer in the feature space, the nearest churned customer and the distance.

    Points whose best find is not yet certain are searched again with a wider
    reach, until the reach spans all points.  Each round's finds are kept in the
    shared checkpoint folder, so it runs once and the returned plan does not
    carry its lineage.  Without churned customers there are no rows.
    """
    checkpoint_root(dim.sparkSession)
    rows, _ = standardized(dim, (T, M, S))
    rows = rows.persist()
    spread = [F.stddev_pop(F.col(c).cast("double")) for c in (T, S)] + [F.max(c) - F.min(c) for c in (T, S)]
    tenure_unit, service_unit, tenure_span, service_span = rows.agg(*spread).first()
    churned_pts = (
        rows.filter(F.col("has_churned"))
        .groupBy(T, S, M)
        .agg(F.min("customer_id").alias("nid"), F.first(ZT).alias(ZT), F.first(ZM).alias(ZM), F.first(ZS).alias(ZS))
        .persist()
    )
    remaining = rows.filter(~F.col("has_churned")).select(T, S, M, ZT, ZM, ZS).dropDuplicates([T, S, M])
    best = None
    while True:
        found = _search(remaining, churned_pts, tenure_reach, service_reach).checkpoint()
        # An unprobed cell is farther away than the reach in tenure or in services, where that leaves any.
        bounds = [(tenure_reach + 1) / (tenure_unit or 1.0)] if tenure_reach < (tenure_span or 0) else []
        bounds += [(service_reach + 1) / (service_unit or 1.0)] if service_reach < (service_span or 0) else []
        certain = found.filter(F.col("distance") <= min(bounds)) if bounds else found
        best = certain if best is None else best.unionByName(certain)
        if not bounds or churned_pts.isEmpty():
            break
        remaining = remaining.join(certain.select(T, S, M), [T, S, M], "left_anti").checkpoint()
        if remaining.isEmpty():
            break
        tenure_reach, service_reach = 4 * tenure_reach, 3 * service_reach
    churned_pts.unpersist()
    rows.unpersist()
    active = standardized(dim, (T, M, S))[0].filter(~F.col("has_churned"))
    return active.join(best, [T, S, M], "inner").select("customer_id", "neighbour_customer_id", "distance")
