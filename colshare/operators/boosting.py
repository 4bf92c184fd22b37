"""Gradient-boosted trees of the XGBoost kind (Chen and Guestrin, KDD 2016).

Training is histogram based. Every feature is bucketed once at sketch quantiles (the
candidate thresholds) into a narrow training table that is materialised. Each tree level is
one aggregate: rows are routed to their current node by a column expression of the tree
grown so far, and ``groupBy(node, feature, bucket)`` sums gradients and hessians with
map-side partial aggregation. Running sums over that histogram rate every split, and one row for
each node, its best split, reaches the driver. After each tree the margin is updated and the table is
materialised again, which keeps plans small and survives executor loss.

Missing values (NULL or NaN) go to a learned default side. A row goes left when its value is
below the node's threshold. Nodes are numbered 0, children of n being 2n+1 and 2n+2.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colshare.functions.quantiles import exact_quantiles, long_values
from colshare.functions.values import as_double, column_types, require_columns
from colshare.session import materialize, new_work_dir

OBJECTIVES = ("logistic", "linear")
DEFAULT_PARAMS = {"num_boost_round": 10, "max_depth": 5, "learning_rate": 0.3,
                  "objective": "logistic", "reg_lambda": 0.1, "subsample": 1.0,
                  "colsample_by_tree": 1.0, "base_score": 0.0, "seed": 42}
MAX_BINS = 64
GAIN_DIGITS = 9
# The training table (with its margin) is rewritten after this many trees, bounding the
# plan that later levels re-evaluate.
MATERIALIZE_EVERY = 1
# Trees are summed in groups of this many per projection when scoring large ensembles.
TREES_PER_PROJECTION = 10


def check_params(params: dict | None) -> dict:
    params = dict(params or {})
    unknown = sorted(set(params) - set(DEFAULT_PARAMS))
    if unknown:
        raise ValueError(f"unknown parameter(s) {unknown}; known: {sorted(DEFAULT_PARAMS)}")
    out = {**DEFAULT_PARAMS, **params}
    if out["objective"] not in OBJECTIVES:
        raise ValueError(f"objective must be one of {OBJECTIVES}")
    if not 0 < float(out["subsample"]) <= 1 or not 0 < float(out["colsample_by_tree"]) <= 1:
        raise ValueError("subsample and colsample_by_tree must lie in (0, 1]")
    if int(out["max_depth"]) < 1 or int(out["num_boost_round"]) < 1:
        raise ValueError("max_depth and num_boost_round must be positive")
    return out


@dataclass
class Node:
    """A tree node. A node without a feature is a leaf; a leaf without a weight adds 0, and
    a split without a threshold sends every row to its default side. ``party`` is kept as
    given when a model is read from a node table."""

    node: int
    feature: str | None = None
    threshold: float | None = None
    default_left: bool | None = None
    leaf_weight: float | None = None
    party: str | None = None


@dataclass
class TreeEnsemble:
    """Trees as {tree: {node: Node}}, the base margin and the objective."""

    trees: list[dict[int, Node]]
    base_score: float = 0.0
    objective: str = "logistic"
    features: list[str] = field(default_factory=list)
    owners: dict[str, str] = field(default_factory=dict)
    label: str | None = None
    label_party: str | None = None
    params: dict = field(default_factory=dict)
    sampled_features: list[list[str]] = field(default_factory=list)

    def tree_sql(self, t: int, column_of: dict[str, str]) -> str:
        """SQL text of tree ``t``: the leaf weight each row reaches. ``column_of`` names the
        (NaN-free double) column holding each feature."""
        nodes = self.trees[t]

        def walk(n: int) -> str:
            nd = nodes.get(n)
            if nd is None:
                return "0.0"
            if nd.feature is None:
                return repr(float(nd.leaf_weight)) if nd.leaf_weight is not None else "0.0"
            x = f"`{column_of[nd.feature]}`"
            left, right = walk(2 * n + 1), walk(2 * n + 2)
            if nd.threshold is None:
                return left if nd.default_left else right
            side = "true" if nd.default_left else "false"
            return (f"(CASE WHEN coalesce({x} < {float(nd.threshold)!r}, {side}) "
                    f"THEN {left} ELSE {right} END)")
        return walk(0)

    def with_margin(self, df: DataFrame, name: str = "margin") -> DataFrame:
        """Add base_score + the leaf weights reached in every tree.

        Features are first normalised once (double, NaN as NULL) into helper columns, so each
        tree node compares a plain column; trees are summed in groups per projection.
        """
        used = sorted({n.feature for t in self.trees for n in t.values() if n.feature})
        require_columns(df, used)
        types = column_types(df)
        column_of = {f: f"_tx{i}" for i, f in enumerate(used)}
        out = df.withColumns({column_of[f]: as_double(f, types[f]) for f in used})
        out = out.withColumn(name, F.lit(float(self.base_score)))
        for start in range(0, len(self.trees), TREES_PER_PROJECTION):
            parts = [self.tree_sql(t, column_of)
                     for t in range(start, min(start + TREES_PER_PROJECTION, len(self.trees)))]
            out = out.withColumn(name, F.col(name) + F.expr(" + ".join(parts)))
        return out.drop(*column_of.values())

    def score(self, df: DataFrame, prob_col: str = "probability",
              pred_col: str = "prediction") -> DataFrame:
        """Logistic: probability and 0/1 prediction; linear: the numeric prediction only."""
        m = self.with_margin(df, "_margin")
        if self.objective == "linear":
            return m.withColumnRenamed("_margin", pred_col)
        return (m.withColumn(prob_col, F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_margin"))))
                 .withColumn(pred_col, (F.col(prob_col) >= F.lit(0.5)).cast("int"))
                 .drop("_margin"))

    def node_rows(self) -> list[tuple]:
        rows = []
        for t, nodes in enumerate(self.trees):
            for n in sorted(nodes):
                nd = nodes[n]
                party = nd.party if nd.party is not None else self.owners.get(nd.feature)
                rows.append((t, n, party, nd.feature,
                             None if nd.threshold is None else float(nd.threshold),
                             nd.default_left,
                             None if nd.leaf_weight is None else float(nd.leaf_weight)))
        return rows

    def node_table(self, spark) -> DataFrame:
        return spark.createDataFrame(self.node_rows(), NODE_SCHEMA)

    @property
    def depth(self) -> int:
        def d(nodes, n):
            nd = nodes.get(n)
            return 0 if nd is None or nd.feature is None else \
                1 + max(d(nodes, 2 * n + 1), d(nodes, 2 * n + 2))
        return max((d(t, 0) for t in self.trees), default=0)


NODE_SCHEMA = ("tree int, node int, party string, feature string, threshold double, "
               "default_left boolean, leaf_weight double")


def from_node_rows(rows, base_score: float, objective: str, owners=None) -> TreeEnsemble:
    """Build an ensemble from (tree, node, feature, threshold, default_left, leaf_weight)
    records (e.g. collected from a node table)."""
    trees: dict[int, dict[int, Node]] = {}
    feats: list[str] = []
    for r in rows:
        party = (r.asDict() if hasattr(r, "asDict") else dict(r)).get("party")
        trees.setdefault(int(r["tree"]), {})[int(r["node"])] = Node(
            int(r["node"]), r["feature"], r["threshold"], r["default_left"], r["leaf_weight"],
            party)
        if r["feature"] and r["feature"] not in feats:
            feats.append(r["feature"])
    ordered = [trees[t] for t in sorted(trees)]
    return TreeEnsemble(ordered, float(base_score), objective, feats, dict(owners or {}))


def _gradients(objective: str, y: Column, margin: Column) -> tuple[Column, Column]:
    if objective == "logistic":
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        return p - y, p * (F.lit(1.0) - p)
    return margin - y, F.lit(1.0)


def candidate_thresholds(df: DataFrame, features: list[str], max_bins: int = MAX_BINS) -> dict:
    """Distinct quantiles at i / max_bins per feature, above its minimum: the split
    candidates. Exact quantiles keep them identical from run to run."""
    probs = [i / max_bins for i in range(max_bins + 1)]
    q = exact_quantiles(long_values(df, features), probs, ["column"], max_groups=len(features))
    per: dict[str, list[float]] = {f: [] for f in features}
    for r in q.collect():
        if r["q"] is not None:
            per[r["column"]].append(r["q"])
    out = {}
    for f, qs in per.items():
        lo = min(qs) if qs else None
        out[f] = sorted({v for v in qs if v > lo}) if qs else []
    return out


def _bucket(x: Column, edges: list[float]) -> Column:
    """Number of thresholds at or below x (so x < edges[k] iff bucket <= k); -1 if missing."""
    if not edges:
        return F.when(x.isNull(), F.lit(-1)).otherwise(F.lit(0))
    arr = F.array(*[F.lit(float(e)) for e in edges])
    cnt = F.size(F.filter(arr, lambda e: e <= x))
    return F.when(x.isNull(), F.lit(-1)).otherwise(cnt)


def best_splits(hist: DataFrame, buckets: list[int], lam: float) -> DataFrame:
    """The best split of every node, one row each, from sums of gradients by (node, f, b).

    ``b`` is the bucket of feature number ``f``, -1 for missing values, and ``buckets`` has the number of
    each feature's buckets. Running sums over the buckets give the left side of every possible bound; missing
    values are tried on either side. The highest gain wins, then the first feature, the lowest bound and the
    left side. Returns (node, G, H, best): the node's sums, and ``best`` with f, bound (rows of lower
    buckets go left), default_left, gain, GL and HL, or NULL where no split gains anything.
    """
    # SQL text, since this runs for every level of every tree and columns built one by one take longer
    # than the search. One exchange serves the sums and the choice; a node has features x buckets rows.
    cell = "PARTITION BY node, f"
    upto = f"{cell} ORDER BY b ROWS UNBOUNDED PRECEDING"
    sums = hist.repartition("node").selectExpr(
        "node", "f", "b", f"sum(G) OVER ({cell}) AS G", f"sum(H) OVER ({cell}) AS H",
        f"sum(if(b < 0, G, 0D)) OVER ({cell}) AS gm", f"sum(if(b < 0, H, 0D)) OVER ({cell}) AS hm",
        f"sum(if(b < 0, 0D, G)) OVER ({upto}) AS gl", f"sum(if(b < 0, 0D, H)) OVER ({upto}) AS hl",
        f"min(if(b < 0, NULL, b)) OVER ({cell}) AS lowest")
    # Below the lowest bucket there is a bound of its own only if that isn't the first one.
    tried = sums.selectExpr(
        "node", "f", "G", "H", "CASE WHEN b >= 0 THEN b + 1 WHEN lowest > 0 THEN 1 END AS bound",
        "inline(array(struct(true AS default_left, gl + gm AS GL, hl + hm AS HL), struct(false AS default_left, gl AS GL, hl AS HL)))")
    last = f"element_at(array({', '.join(map(str, buckets))}), f + 1)"
    gain = f"round(GL * GL / (HL + {lam}D) + (G - GL) * (G - GL) / (H - HL + {lam}D) - G * G / (H + {lam}D), {GAIN_DIGITS})"
    rated = tried.selectExpr("*", f"if(bound < {last} AND HL > 0 AND H - HL > 0, {gain}, NULL) AS gain")
    return rated.groupBy("node").agg(
        F.expr("min_by(G, f) AS G"), F.expr("min_by(H, f) AS H"),
        F.expr("max_by(struct(f, bound, default_left, gain, GL, HL), if(gain > 0, struct(gain, -f, -bound, default_left), NULL)) AS best"))


def _route(levels: list[dict], bucket_cols: list[str]) -> Column:
    """Node id each row reaches under the splits grown so far.

    One nested CASE shaped like the tree itself (each split appears once), so its size grows
    with the number of nodes, not exponentially with depth. It is built as SQL text, a single
    call into the JVM however large the tree.
    """
    splits = {n: v for level in levels for n, v in level.items()}

    def walk(n: int) -> str:
        if n not in splits:
            return str(n)
        fi, k, default_left = splits[n]
        b = f"`{bucket_cols[fi]}`"
        left, right = walk(2 * n + 1), walk(2 * n + 2)
        known = "" if default_left else f"{b} >= 0 AND "  # a missing value has a bucket below 0
        return f"(CASE WHEN {known}{b} < {int(k)} THEN {left} ELSE {right} END)"
    return F.expr(walk(0))


def train_boosted_trees(df: DataFrame, features: list[str], label: str, key: list[str],
                        params: dict | None = None, owners: dict[str, str] | None = None,
                        label_party: str | None = None, work_dir: str | None = None,
                        max_bins: int = MAX_BINS) -> TreeEnsemble:
    """Grow ``num_boost_round`` trees of depth at most ``max_depth``.

    Rows with a NULL label are not used; NaN features count as missing. Row subsampling keeps
    a row of tree t when ``xxhash64(key, seed, t)`` falls below the fraction; each tree splits
    only on ``max(1, round(colsample_by_tree * d))`` features drawn with a seeded generator.
    """
    p = check_params(params)
    spark = df.sparkSession
    require_columns(df, features + [label] + key)
    types = column_types(df)
    work = work_dir or new_work_dir(spark, "boost")
    d = len(features)
    base = materialize(
        df.select(*key, *[as_double(f, types[f]).alias(f) for f in features],
                  as_double(label, types[label]).alias("_y")).where(F.col("_y").isNotNull()),
        f"{work}/base")
    edges = candidate_thresholds(base, features, max_bins)
    bcols = [f"_b{i}" for i in range(d)]
    table = materialize(base.select(*key, "_y", *[_bucket(F.col(f), edges[f]).alias(bcols[i])
                                                  for i, f in enumerate(features)])
                        .withColumn("_m", F.lit(float(p["base_score"]))), f"{work}/t0")
    lam, lr = float(p["reg_lambda"]), float(p["learning_rate"])
    rng = np.random.RandomState(int(p["seed"]))
    n_cols = max(1, int(round(float(p["colsample_by_tree"]) * d)))
    trees, sampled = [], []
    for t in range(int(p["num_boost_round"])):
        allowed = sorted(rng.choice(d, n_cols, replace=False).tolist()) if n_cols < d else list(range(d))
        sampled.append([features[i] for i in allowed])
        g, h = _gradients(p["objective"], F.col("_y"), F.col("_m"))
        rows = table.select(*bcols, "_m", g.alias("_g"), h.alias("_h"), *key)
        if float(p["subsample"]) < 1.0:
            u = (F.abs(F.xxhash64(*[F.col(k) for k in key], F.lit(int(p["seed"])), F.lit(t)))
                 % F.lit(1_000_000)) / F.lit(1_000_000.0)
            rows = rows.where(u < F.lit(float(p["subsample"])))
        cells = "inline(array(" + ", ".join(f"struct({i} AS f, {bcols[i]} AS b)" for i in allowed) + "))"
        levels: list[dict] = []
        nodes: dict[int, Node] = {}
        totals: dict[int, tuple[float, float]] = {}
        frontier = {0}
        for depth in range(int(p["max_depth"])):
            hist = rows.withColumn("node", _route(levels, bcols)).where(f"node IN ({', '.join(map(str, frontier))})") \
                .selectExpr("node", "_g", "_h", cells).groupBy("node", "f", "b").agg(F.expr("sum(_g) AS G"), F.expr("sum(_h) AS H"))
            level = {}
            for r in best_splits(hist, [len(edges[f]) + 1 for f in features], lam).collect():
                n, best = r["node"], r["best"]
                totals[n] = (r["G"], r["H"])
                if best is not None:
                    f = features[best["f"]]
                    nodes[n] = Node(n, f, float(edges[f][best["bound"] - 1]), best["default_left"])
                    level[n] = (best["f"], best["bound"], best["default_left"])
                    totals[2 * n + 1] = (best["GL"], best["HL"])
                    totals[2 * n + 2] = (r["G"] - best["GL"], r["H"] - best["HL"])
            levels.append(level)
            frontier = {c for n in level for c in (2 * n + 1, 2 * n + 2)}
            if not frontier:
                break
        # Leaf weights from the gradient sums already known for every leaf.
        for n in _leaves(nodes):
            G, H = totals.get(n, (0.0, 0.0))
            nodes[n] = Node(n, leaf_weight=float(-lr * G / (H + lam)))
        trees.append(nodes)
        # Margin update for every row (sampled or not), then cut the lineage.
        leaf_of = F.expr("map(" + ", ".join(f"{n}, {nodes[n].leaf_weight!r}"
                                            for n in _leaves_of(nodes)) + ")")
        table = table.withColumn("_m", F.col("_m") + F.element_at(leaf_of, _route(levels, bcols)))
        if (t + 1) % MATERIALIZE_EVERY == 0:
            table = materialize(table, f"{work}/t{t + 1}")
    return TreeEnsemble(trees, float(p["base_score"]), p["objective"], list(features),
                        dict(owners or {}), label, label_party, p, sampled)


def _leaves(nodes: dict[int, Node]) -> list[int]:
    """Node ids that are leaves of the tree defined by the split nodes in ``nodes``."""
    out, stack = [], [0]
    while stack:
        n = stack.pop()
        if n in nodes and nodes[n].feature is not None:
            stack += [2 * n + 1, 2 * n + 2]
        else:
            out.append(n)
    return sorted(out)


def _leaves_of(nodes: dict[int, Node]) -> list[int]:
    return [n for n, nd in nodes.items() if nd.feature is None]


def log_loss(y: Column, p: Column) -> Column:
    eps = F.lit(1e-15)
    q = F.least(F.greatest(p, eps), F.lit(1.0) - eps)
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def stump_splits(df: DataFrame, features: list[str], label: str, lam: float = 0.1,
                 lr: float = 0.3) -> DataFrame:
    """Best exact depth-1 split from margin 0 (p = 0.5, g = p - y, h = p(1 - p)).

    Candidates are every distinct value t of every feature except its smallest, rows with
    x < t going left. Per-value gradient sums come from one aggregate; running sums over the
    sorted values of each feature give GL and HL. Returns the one best row: feature,
    threshold, gain, left_weight, right_weight, left_rows, right_rows.
    """
    from colshare.functions.ordering import cumulative

    types = column_types(df)
    g = F.lit(0.5) - F.col("_y")
    cells = F.array(*[F.struct(F.lit(i).alias("fi"), F.lit(f).alias("feature"),
                               as_double(f, types[f]).alias("x")) for i, f in enumerate(features)])
    rows = df.select(as_double(label, types[label]).alias("_y"), F.inline(cells))
    per_value = rows.groupBy("fi", "feature", "x").agg(
        F.sum(g).alias("gs"), (F.count(F.lit(1)) * 0.25).alias("hs"),
        F.count(F.lit(1)).alias("ns"))
    run = cumulative(per_value, ["x"], ["gs", "hs", "ns"], ["fi", "feature"], max_groups=len(features))
    tot = per_value.groupBy("fi").agg(F.sum("gs").alias("G"), F.sum("hs").alias("H"),
                                      F.sum("ns").alias("N"))
    cand = run.join(F.broadcast(tot), "fi").where(F.col("position") > 0).select(
        "fi", "feature", F.col("x").alias("threshold"),
        (F.col("cum_gs") - F.col("gs")).alias("GL"), (F.col("cum_hs") - F.col("hs")).alias("HL"),
        (F.col("cum_ns") - F.col("ns")).alias("NL"), "G", "H", "N")
    lam_c = F.lit(float(lam))
    gain = (F.col("GL") ** 2 / (F.col("HL") + lam_c)
            + (F.col("G") - F.col("GL")) ** 2 / (F.col("H") - F.col("HL") + lam_c)
            - F.col("G") ** 2 / (F.col("H") + lam_c))
    scored = cand.select("*", gain.alias("gain"))
    best = scored.orderBy(F.round("gain", GAIN_DIGITS).desc(), "fi", "threshold").limit(1)
    return best.select(
        "feature", "threshold", "gain",
        (-F.lit(lr) * F.col("GL") / (F.col("HL") + lam_c)).alias("left_weight"),
        (-F.lit(lr) * (F.col("G") - F.col("GL")) / (F.col("H") - F.col("HL") + lam_c)).alias("right_weight"),
        F.col("NL").cast("bigint").alias("left_rows"),
        (F.col("N") - F.col("NL")).cast("bigint").alias("right_rows"))


