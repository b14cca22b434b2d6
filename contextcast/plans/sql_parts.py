"""Building blocks of the reference SQL (DuckDB dialect) that tests compare
the Spark jobs with. Each job's full statement is a constant beside its code.

The statements restate each rule in plain SQL -- window functions for "latest
row", cross joins for kernel weights -- so they check the Spark plans, which
compute the same things differently.
"""

from __future__ import annotations

FEATURES = ["MedInc", "HouseAge", "AveRooms", "AveOccup"]


def ok(col: str) -> str:
    return f"({col} IS NOT NULL AND isfinite({col}) AND {col} >= 0)"


def all_ok(cols) -> str:
    return " AND ".join(ok(c) for c in cols)


def reason(cols) -> str:
    nul = " OR ".join(f"{c} IS NULL" for c in cols)
    nan = " OR ".join(f"isnan({c})" for c in cols)
    inf = " OR ".join(f"isinf({c})" for c in cols)
    neg = " OR ".join(f"{c} < 0" for c in cols)
    return (f"CASE WHEN {nul} THEN 'null_feature' WHEN {nan} THEN 'nan_feature' "
            f"WHEN {inf} THEN 'infinite_feature' WHEN {neg} THEN 'negative_feature' END")


def unit(seed, salt: str, key: str = "block_id") -> str:
    return f"(('0x' || left(md5('{seed}:{salt}:' || CAST({key} AS VARCHAR)), 8))::BIGINT / 4294967296.0)"


def digest(seed, salt: str, key: str = "block_id") -> str:
    return f"md5('{seed}:{salt}:' || CAST({key} AS VARCHAR))"


def district(col: str = "district") -> str:
    return f"replace(lower(trim({col})), ' ', '_')"


# Latest load per block; ties go to the greatest MedHouseVal, then to the
# greatest remaining columns in table order, nulls last (a copy with a field
# nulled out loses to the complete row).
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "MedHouseVal", "district", "MedInc", "HouseAge", "AveRooms", "AveBedrms", "Population",
    "AveOccup", "observed_at"])

CURRENT = f"""current_blocks AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY block_id
                                 ORDER BY ingested_at DESC, {_TIE_BREAK}) AS _rn
    FROM housing_blocks) WHERE _rn = 1)"""


def split_ctes(seed=42, test_size: float = 0.2) -> str:
    cols = FEATURES + ["MedHouseVal"]
    return f"""{CURRENT},
usable AS (SELECT * FROM current_blocks WHERE {all_ok(cols)}),
split AS (SELECT *, CASE WHEN {unit(seed, 'split')} < {test_size} THEN 'test' ELSE 'train' END AS split
          FROM usable)"""


def context_cte(name: str = "ctx", n: int = 100, seed=42, source: str = "split",
                where: str = "split = 'train'") -> str:
    return f"""{name} AS (SELECT * FROM {source} WHERE {where}
            ORDER BY {digest(seed, 'context')}, block_id LIMIT {n})"""


def kernel_ctes(ctx: str, queries: str, h: float = 0.5, prefix: str = "k",
                features=FEATURES, n_estimators=1, seed=42) -> str:
    """CTEs ending in ``<prefix>_p(_qkey, prediction)``: the kernel prediction
    of every query row (``queries`` has a unique ``_qkey`` and the feature
    columns) from the context ``ctx``.

    Member e of an ensemble keeps the ceil(0.8 n) context rows smallest by
    (md5('<seed>:member:<e>:<block_id>'), block_id) and shifts distances by its
    own minimum; one member uses the whole context. ``n_estimators`` and
    ``seed`` may be numbers or SQL expressions (e.g. read from a version's
    parameters).
    """
    stats = ", ".join(
        f"avg({f}) AS m{i}, stddev_pop({f}) AS s{i}, max({f}) = min({f}) AS c{i}"
        for i, f in enumerate(features))
    zc = ", ".join(f"CASE WHEN c{i} THEN 0 ELSE ({f} - m{i}) / s{i} END AS z{i}"
                   for i, f in enumerate(features))
    zq = zc.replace(" AS z", " AS _z")
    dist = " + ".join(f"power(qz._z{i} - cz.z{i}, 2)" for i in range(len(features)))
    scale = 2.0 * h * h
    e_sql = str(int(n_estimators)) if isinstance(n_estimators, int) else n_estimators
    seed_sql = f"'{seed}'" if isinstance(seed, int) else seed
    members = f"""{prefix}_mem AS (
  SELECT _e, _cid FROM (
    SELECT e.e AS _e, c._cid, count(*) OVER (PARTITION BY e.e) AS _n,
           row_number() OVER (PARTITION BY e.e ORDER BY md5(CAST({seed_sql} AS VARCHAR) || ':member:' ||
                              CAST(e.e AS VARCHAR) || ':' || CAST(c._cid AS VARCHAR)), c._cid) AS _rn
    FROM {prefix}_cz c, (SELECT unnest(range(1, ({e_sql}) + 1)) AS e) e)
  WHERE _rn <= CASE WHEN ({e_sql}) = 1 THEN _n ELSE (4 * _n + 4) // 5 END)"""
    return f"""{prefix}_stats AS (SELECT {stats} FROM {ctx}),
{prefix}_cz AS (SELECT c.block_id AS _cid, c.MedHouseVal AS _y, {zc} FROM {ctx} c, {prefix}_stats),
{members},
{prefix}_qz AS (SELECT q._qkey, {zq} FROM {queries} q, {prefix}_stats),
{prefix}_d AS (SELECT qz._qkey, m._e, cz._y, {dist} AS _d
               FROM {prefix}_qz qz, {prefix}_cz cz JOIN {prefix}_mem m ON m._cid = cz._cid),
{prefix}_w AS (SELECT _qkey, _e, _y, exp(-(_d - min(_d) OVER (PARTITION BY _qkey, _e)) / {scale}) AS _w
               FROM {prefix}_d),
{prefix}_pm AS (SELECT _qkey, _e, sum(_w * _y) / sum(_w) AS _pe FROM {prefix}_w GROUP BY _qkey, _e),
{prefix}_p AS (SELECT _qkey, avg(_pe) AS prediction FROM {prefix}_pm GROUP BY _qkey)"""


def latest_version_cte(model: str = "house_value_icl", name: str = "lv") -> str:
    """The greatest integer version of ``model`` with its parameters."""
    return f"""{name} AS (SELECT CAST(version AS INTEGER) AS version, params FROM model_versions
       WHERE model = '{model}' ORDER BY CAST(version AS INTEGER) DESC LIMIT 1)"""


MODEL_INPUTS = [*FEATURES, "Population"]


def _by_name(name: str, table: str = "") -> str:
    return f"CASE {name} " + " ".join(f"WHEN '{f}' THEN {table}{f}" for f in MODEL_INPUTS) + " END"


def version_kernel_ctes(queries: str, h: float = 0.5) -> str:
    """CTEs ending in ``vk_p(_qkey, model, version, prediction)``: what each version
    predicts for the rows of ``queries`` (_qkey, model, version, task, the model
    inputs) from its own context, features, ensemble size and seed. Only rows with
    all features of their version get a prediction."""
    same = "v.model = q.model AND v.version = q.version AND v.task IS NOT DISTINCT FROM q.task"
    group = "model, version, task"
    return f"""vk_params AS (SELECT DISTINCT ON (model, CAST(version AS INTEGER)) model, CAST(version AS INTEGER) AS version,
       CAST(params['n_estimators'] AS INTEGER) AS e, params['seed'] AS seed, string_split(params['features'], ',') AS feats
  FROM model_versions ORDER BY model, CAST(version AS INTEGER)),
vk_long AS (SELECT c.model, c.version, c.task, c.block_id, c.MedHouseVal AS y, p.e, p.seed, f.f, {_by_name('f.f', 'c.')} AS x
  FROM version_contexts c JOIN vk_params p USING (model, version), unnest(p.feats) f(f)),
vk_ok AS (SELECT * FROM vk_long QUALIFY count(*) FILTER (x IS NULL) OVER (PARTITION BY {group}, block_id) = 0),
vk_stat AS (SELECT {group}, f, avg(x) AS m, stddev_pop(x) AS s, max(x) = min(x) AS c FROM vk_ok GROUP BY ALL),
vk_cz AS (SELECT o.{group.replace(', ', ', o.')}, o.block_id, o.f, CASE WHEN s.c THEN 0 ELSE (o.x - s.m) / s.s END AS z
  FROM vk_ok o JOIN vk_stat s ON o.model = s.model AND o.version = s.version AND o.task IS NOT DISTINCT FROM s.task AND o.f = s.f),
vk_rows AS (SELECT DISTINCT {group}, block_id, y, e AS size, seed FROM vk_ok),
vk_mem AS (SELECT * FROM (SELECT r.*, m.e FROM vk_rows r, unnest(range(1, size + 1)) m(e))
  QUALIFY row_number() OVER (PARTITION BY {group}, e ORDER BY md5(seed || ':member:' || e || ':' || block_id), block_id)
    <= CASE WHEN size = 1 THEN 1e9 ELSE (4 * count(*) OVER (PARTITION BY {group}, e) + 4) // 5 END),
vk_q AS (SELECT q._qkey, v.{group.replace(', ', ', v.')}, v.f, {_by_name('v.f', 'q.')} AS x, v.m, v.s, v.c
  FROM {queries} q JOIN vk_stat v ON {same}),
vk_qz AS (SELECT _qkey, {group}, f, CASE WHEN c THEN 0 ELSE (x - m) / s END AS z FROM vk_q
  QUALIFY count(*) FILTER (NOT {ok('x')}) OVER (PARTITION BY _qkey, {group}) = 0),
vk_d AS (SELECT q._qkey, q.model, q.version, q.task, v.block_id, sum(power(q.z - v.z, 2)) AS d
  FROM vk_qz q JOIN vk_cz v ON {same} AND v.f = q.f GROUP BY ALL),
vk_w AS (SELECT q._qkey, q.model, q.version, v.e, v.y,
                exp(-(q.d - min(q.d) OVER (PARTITION BY q._qkey, q.model, q.version, v.e)) / {2.0 * h * h}) AS w
  FROM vk_d q JOIN vk_mem v ON {same} AND v.block_id = q.block_id),
vk_p AS (SELECT _qkey, model, version, avg(p) AS prediction
  FROM (SELECT _qkey, model, version, e, sum(w * y) / sum(w) AS p FROM vk_w GROUP BY ALL) GROUP BY _qkey, model, version)"""
