"""Reference SQL for the cover-plot jobs."""

_MEAS = ["elevation", "aspect", "slope", "hdhydro", "vdhydro", "hdroadways", "hillshade_9am", "hillshade_noon", "hillshade_3pm", "hdfirepoints"]


def _code(prefix: str, size: int) -> str:
    ones = " + ".join(f"CAST({prefix}_{k} = 1 AS INT)" for k in range(1, size + 1))
    zeros = " + ".join(f"CAST({prefix}_{k} = 0 AS INT)" for k in range(1, size + 1))
    pick = " ".join(f"WHEN {prefix}_{k} = 1 THEN {k}" for k in range(1, size + 1))
    return f"CASE WHEN ({ones}) = 1 AND ({zeros}) = {size - 1} THEN CASE {pick} END END"


PLOTS = f"""
plots AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plot_id ORDER BY plot_id) AS rn_ FROM cover_plots) WHERE rn_ = 1),
coded AS (SELECT *, CAST({_code("wa", 4)} AS INT) AS wilderness_area, CAST({_code("soil_type", 40)} AS INT) AS soil_type FROM plots)
"""

INGEST_COVER_PLOTS_SQL = f"""
WITH {PLOTS}
SELECT plot_id, {", ".join(_MEAS)}, wilderness_area, soil_type, cover_type FROM coded
WHERE wilderness_area IS NOT NULL AND soil_type IS NOT NULL
"""

EXPORT_COVER_JSON_SQL = "SELECT * FROM cover_plots"


def _bin(c: str) -> str:
    terms = [f"CAST(CAST({c} AS DOUBLE) >= lo_{c} + {i} * ((hi_{c} - lo_{c}) / 9) AS INT)" for i in range(9)]
    terms.append(f"CAST(CAST({c} AS DOUBLE) >= hi_{c} AS INT)")
    return f"CAST(CASE WHEN {c} IS NULL THEN NULL ELSE ({' + '.join(terms)}) END AS VARCHAR)"


_FEATS = _MEAS + ["wilderness_area", "soil_type"]

COVER_FEATURE_RANKING_SQL = f"""
WITH {PLOTS},
ext AS (SELECT {", ".join(f"min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}" for c in _MEAS)} FROM coded),
b AS (SELECT cover_type, {", ".join(f"{_bin(c)} AS {c}" for c in _MEAS)}, CAST(wilderness_area AS VARCHAR) AS wilderness_area,
             CAST(soil_type AS VARCHAR) AS soil_type FROM coded, ext),
long_ AS ({" UNION ALL ".join(f"SELECT {i + 1} AS position, '{c}' AS feature, {c} AS value, cover_type FROM b" for i, c in enumerate(_FEATS))}),
cells AS (SELECT position, feature, value, cover_type, count(*)::DOUBLE AS n FROM long_ GROUP BY ALL),
vv AS (SELECT position, feature, value, sum(n) AS nv, -sum(0) AS z FROM cells GROUP BY ALL),
ve AS (SELECT c.position, c.feature, c.value, v.nv, -sum(c.n / v.nv * log2(c.n / v.nv)) AS hv FROM cells c JOIN vv v
       ON c.feature = v.feature AND c.value IS NOT DISTINCT FROM v.value GROUP BY ALL),
tot AS (SELECT count(*)::DOUBLE AS n FROM b),
hl AS (SELECT -sum(c / t.n * log2(c / t.n)) AS h FROM (SELECT cover_type, count(*)::DOUBLE AS c FROM b GROUP BY ALL), tot t),
g AS (SELECT position, feature, greatest(0.0, (SELECT h FROM hl) - sum(nv / (SELECT n FROM tot) * hv)) AS gain FROM ve GROUP BY ALL)
SELECT feature, gain, CAST(row_number() OVER (ORDER BY round(gain, 10) DESC, position DESC) AS INT) AS rank FROM g
"""

INGEST_CREDIT_APPLICATIONS_SQL = """
SELECT app_id, CASE WHEN a1 = '?' THEN NULL ELSE a1 END AS a1, a2, a3, CASE WHEN a4 = '?' THEN NULL ELSE a4 END AS a4,
       CASE WHEN a5 = '?' THEN NULL ELSE a5 END AS a5, CASE WHEN a6 = '?' THEN NULL ELSE a6 END AS a6,
       CASE WHEN a7 = '?' THEN NULL ELSE a7 END AS a7, a8, a9, a10, a11, a12, a13, a14, a15, label
FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY app_id) AS rn_ FROM credit_applications)
WHERE rn_ = 1 AND label IN ('+', '-')
"""

ORDINAL_LINK_EXPERIMENT_SQL = """
WITH runs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY run_id) AS rn_ FROM training_runs) WHERE rn_ = 1),
p AS (SELECT lower(trim(function)) AS function, epochs,
             TRY_CAST(nullif(replace(trim(time_taken), ',', '.'), '') AS DOUBLE) AS s,
             TRY_CAST(nullif(replace(trim(accuracy), ',', '.'), '') AS DOUBLE) AS acc FROM runs)
SELECT function, epochs, count(*) AS runs, avg(s) AS mean_seconds, avg(CASE WHEN epochs > 0 THEN s / epochs END) AS seconds_per_epoch,
       avg(acc) AS mean_accuracy
FROM p WHERE function IN ('norm', 'log', 'gumbel', 'r_gumbel') AND epochs IS NOT NULL GROUP BY ALL
"""
