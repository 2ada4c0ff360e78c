"""Reference SQL for the credit split statistics."""

_N_EDGES = 10
_NUMERIC = ["a2", "a3", "a8", "a11", "a14", "a15"]
_FEATURES = [f"a{i}" for i in range(1, 16)]


def _bin(col: str) -> str:
    lo, hi = f"lo_{col}", f"hi_{col}"
    terms = [f"(CAST({col} AS DOUBLE) >= {lo} + {i} * (({hi} - {lo}) / 9))::INT" for i in range(_N_EDGES - 1)]
    terms.append(f"(CAST({col} AS DOUBLE) >= {hi})::INT")
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE CAST(({' + '.join(terms)}) AS VARCHAR) END"


def _text(col: str) -> str:
    if col in _NUMERIC:
        return _bin(col)
    return f"CASE WHEN {col} = '?' THEN NULL ELSE {col} END"


_EXTENTS = ", ".join(f"min(CAST({c} AS DOUBLE)) AS lo_{c}, max(CAST({c} AS DOUBLE)) AS hi_{c}" for c in _NUMERIC)

CREDIT_BINNED = f"""
apps AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY app_id) AS rn_
                        FROM credit_applications) WHERE rn_ = 1),
ext AS (SELECT {_EXTENTS} FROM apps),
binned AS (SELECT app_id, label, {", ".join(f"{_text(c)} AS {c}" for c in _FEATURES)} FROM apps, ext),
long_ AS ({" UNION ALL ".join(f"SELECT {i + 1} AS position, '{c}' AS feature, {c} AS value, label FROM binned" for i, c in enumerate(_FEATURES))}),
cells AS (SELECT position, feature, value, label, count(*)::DOUBLE AS n FROM long_ GROUP BY ALL),
vstats AS (SELECT position, feature, value, sum(n) AS n, count(*) AS n_labels
           FROM cells GROUP BY ALL),
ventropy AS (SELECT c.position, c.feature, c.value, v.n,
                    greatest(0.0, -sum((c.n / v.n) * log2(c.n / v.n))) AS entropy,
                    greatest(0.0, 1 - sum((c.n / v.n) * (c.n / v.n))) AS gini
             FROM cells c JOIN vstats v ON c.feature = v.feature AND c.value IS NOT DISTINCT FROM v.value
             GROUP BY ALL),
labels_ AS (SELECT label, count(*)::DOUBLE AS n FROM binned GROUP BY label),
total AS (SELECT sum(n) AS n FROM labels_),
hlabel AS (SELECT -sum((l.n / t.n) * log2(l.n / t.n)) AS h, 1 - sum((l.n / t.n) * (l.n / t.n)) AS g FROM labels_ l, total t),
fscores AS (SELECT e.position, e.feature,
                   greatest(0.0, (SELECT h FROM hlabel) - sum(e.n / t.n * e.entropy)) AS gain,
                   greatest(0.0, sum(e.n / t.n * e.gini)) AS split_gini
            FROM ventropy e, total t GROUP BY ALL)
"""

VALUE_FREQUENCIES_SQL = f"""
WITH {CREDIT_BINNED},
all_long AS (SELECT feature, value FROM long_ UNION ALL SELECT 'label', label FROM binned)
SELECT feature, value, count(*) AS n, count(*) / (SELECT count(*) FROM binned) AS share
FROM all_long GROUP BY ALL
"""

DISTINCT_VALUES_SQL = f"""
WITH {CREDIT_BINNED}
SELECT DISTINCT feature, value FROM (SELECT feature, value FROM long_ UNION ALL SELECT 'label', label FROM binned)
"""

MAJORITY_LABEL_SQL = f"""
WITH {CREDIT_BINNED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY feature, value ORDER BY n DESC, label) AS r FROM cells)
SELECT r.feature, r.value, r.label AS majority, CAST(r.n AS BIGINT) AS n_majority, CAST(v.n AS BIGINT) AS n
FROM ranked r JOIN vstats v ON r.feature = v.feature AND r.value IS NOT DISTINCT FROM v.value
WHERE r.r = 1
"""

LABEL_PURITY_SQL = f"""
WITH {CREDIT_BINNED}
SELECT feature, value, n_labels, n_labels = 1 AS pure FROM vstats
"""

LABEL_ENTROPY_SQL = f"""
WITH {CREDIT_BINNED}
SELECT feature, value, CAST(n AS BIGINT) AS n, entropy FROM ventropy
"""

LABEL_GINI_SQL = f"""
WITH {CREDIT_BINNED}
SELECT feature, value, CAST(n AS BIGINT) AS n, gini FROM ventropy
"""

INFORMATION_GAIN_SQL = f"""
WITH {CREDIT_BINNED}
SELECT feature, gain FROM fscores
"""

SPLIT_GINI_SQL = f"""
WITH {CREDIT_BINNED}
SELECT feature, split_gini FROM fscores
"""

CREDIT_SPLIT_REPORT_SQL = f"""
WITH {CREDIT_BINNED}
SELECT feature, gain, split_gini,
       CAST(row_number() OVER (ORDER BY round(gain, 10) DESC, position DESC) AS INT) AS rank
FROM fscores
"""

_OWN = """
own_counts AS (SELECT position, feature, value, count(*)::DOUBLE AS n FROM long_ GROUP BY ALL),
own AS (SELECT position, feature,
               greatest(0.0, -sum(n / (SELECT count(*) FROM binned) * log2(n / (SELECT count(*) FROM binned)))) AS entropy,
               greatest(0.0, 1 - sum(power(n / (SELECT count(*) FROM binned), 2))) AS gini
        FROM own_counts GROUP BY ALL)
"""

FEATURE_IMPURITY_SQL = f"""
WITH {CREDIT_BINNED}, {_OWN}
SELECT feature, entropy, gini FROM own
"""

RANK_FEATURES_SQL = f"""
WITH {CREDIT_BINNED}, {_OWN},
ranked AS (SELECT feature, gini, CAST(row_number() OVER (ORDER BY round(gini, 10), position DESC) AS INT) AS rank FROM own)
SELECT rank, feature, gini FROM ranked WHERE rank <= 5
"""

PAIRWISE_GAIN_SQL = f"""
WITH {CREDIT_BINNED}, {_OWN},
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS va, b.value AS vb
          FROM (SELECT app_id, position, feature, value FROM ({" UNION ALL ".join(f"SELECT app_id, {i + 1} AS position, '{c}' AS feature, {c} AS value FROM binned" for i, c in enumerate(_FEATURES))})) a
          JOIN (SELECT app_id, position, feature, value FROM ({" UNION ALL ".join(f"SELECT app_id, {i + 1} AS position, '{c}' AS feature, {c} AS value FROM binned" for i, c in enumerate(_FEATURES))})) b
          ON a.app_id = b.app_id AND a.position < b.position),
joint AS (SELECT feature_a, feature_b, count(*)::DOUBLE AS n FROM pairs GROUP BY feature_a, feature_b, va, vb),
hab AS (SELECT feature_a, feature_b, -sum(n / (SELECT count(*) FROM binned) * log2(n / (SELECT count(*) FROM binned))) AS h
        FROM joint GROUP BY ALL)
SELECT h.feature_a, h.feature_b, greatest(0.0, oa.entropy + ob.entropy - h.h) AS mi
FROM hab h JOIN own oa ON oa.feature = h.feature_a JOIN own ob ON ob.feature = h.feature_b
"""

BEST_SPLIT_SQL = f"""
WITH {CREDIT_BINNED},
grouped AS (SELECT coalesce(b.a9, '?') AS branch, l.position, l.feature, l.value, l.label
            FROM ({" UNION ALL ".join(f"SELECT app_id, {i + 1} AS position, '{c}' AS feature, {c} AS value, label FROM binned" for i, c in enumerate(_FEATURES) if c != "a9")}) l
            JOIN binned b USING (app_id)),
gcells AS (SELECT branch, position, feature, value, label, count(*)::DOUBLE AS n FROM grouped GROUP BY ALL),
gv AS (SELECT branch, position, feature, value, sum(n) AS nv FROM gcells GROUP BY ALL),
gve AS (SELECT c.branch, c.position, c.feature, c.value, v.nv, -sum(c.n / v.nv * log2(c.n / v.nv)) AS hv
        FROM gcells c JOIN gv v ON c.branch = v.branch AND c.feature = v.feature AND c.value IS NOT DISTINCT FROM v.value
        GROUP BY ALL),
gl AS (SELECT branch, label, count(*)::DOUBLE AS n FROM (SELECT coalesce(a9, '?') AS branch, label FROM binned) GROUP BY ALL),
gt AS (SELECT branch, sum(n) AS n, -sum(0) AS z FROM gl GROUP BY branch),
gh AS (SELECT l.branch, -sum(l.n / t.n * log2(l.n / t.n)) AS h FROM gl l JOIN gt t USING (branch) GROUP BY l.branch),
gs AS (SELECT e.branch, e.position, e.feature, greatest(0.0, h.h - sum(e.nv / t.n * e.hv)) AS gain
       FROM gve e JOIN gt t USING (branch) JOIN gh h USING (branch) GROUP BY e.branch, e.position, e.feature, h.h),
best AS (SELECT *, row_number() OVER (PARTITION BY branch ORDER BY round(gain, 10) DESC, position DESC) AS r FROM gs),
vals AS (SELECT branch, feature, list_sort(list(DISTINCT coalesce(value, '?'))) AS branch_values FROM grouped GROUP BY ALL)
SELECT b.branch, b.feature, b.gain, v.branch_values FROM best b JOIN vals v USING (branch, feature) WHERE b.r = 1
"""

APPLY_BINS_SQL = f"""
WITH {CREDIT_BINNED}
SELECT app_id, {", ".join(f"CAST({_bin(c)} AS INT) AS b_{c}" for c in _NUMERIC)}, label FROM apps, ext
"""
