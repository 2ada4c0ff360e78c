"""Reference SQL for the rating jobs, the saved factor model and the streams."""

from ordgrove.functions.links import normal_cdf_sql, normal_survival_sql

VALID = """
msgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS rn_
                        FROM song_ratings) WHERE rn_ = 1),
valid AS (SELECT * FROM msgs WHERE rating BETWEEN 0 AND 100),
raw_ AS (SELECT *, CAST(round_even((rating - 1) / 20.0, 0) AS INT) AS raw_level FROM valid),
lv AS (SELECT r.*, r.raw_level - m.lo + 1 AS level, m.hi - m.lo + 1 AS n_levels
       FROM raw_ r, (SELECT min(raw_level) AS lo, max(raw_level) AS hi FROM raw_) m)
"""

MODEL = """
ents AS (SELECT entity, entity_id, count(*) AS c, first(factors) AS factors, first(bias) AS bias
         FROM rating_model WHERE entity IN ('user', 'artist') GROUP BY ALL),
usable AS (SELECT * FROM ents WHERE c = 1 AND factors IS NOT NULL AND len(factors) = 2 AND bias IS NOT NULL),
users_ AS (SELECT entity_id AS user_id, factors AS u, bias AS a FROM usable WHERE entity = 'user'),
artists_ AS (SELECT entity_id AS artist_id, factors AS v, bias AS b FROM usable WHERE entity = 'artist'),
glob_ AS (SELECT coalesce(max(bias), 0.0) AS g FROM rating_model WHERE entity = 'global'),
scored AS (SELECT l.*, coalesce(u.u[1], 0.0) * coalesce(v.v[1], 0.0) + coalesce(u.u[2], 0.0) * coalesce(v.v[2], 0.0)
                  + coalesce(u.a, 0.0) + coalesce(v.b, 0.0) + glob_.g AS chi
           FROM lv l LEFT JOIN users_ u USING (user_id) LEFT JOIN artists_ v USING (artist_id), glob_)
"""


def _prob(link: str, level: str = "level") -> str:
    lo = f"({level} - 0.5 + chi)"
    hi = f"({level} + 0.5 + chi)"
    if link == "norm":
        fhi, flo, slo, shi = normal_cdf_sql(hi), normal_cdf_sql(lo), normal_survival_sql(lo), normal_survival_sql(hi)
    elif link == "log":
        fhi, flo = f"1.0 / (1.0 + exp(-{hi}))", f"1.0 / (1.0 + exp(-{lo}))"
        slo, shi = f"1.0 / (1.0 + exp({lo}))", f"1.0 / (1.0 + exp({hi}))"
    elif link == "gumbel":
        fhi, flo = f"exp(-exp(-{hi}))", f"exp(-exp(-{lo}))"
        slo, shi = f"(1.0 - exp(-exp(-{lo})))", f"(1.0 - exp(-exp(-{hi})))"
    else:
        fhi, flo = f"(1.0 - exp(-exp({hi})))", f"(1.0 - exp(-exp({lo})))"
        slo, shi = f"exp(-exp({lo}))", f"exp(-exp({hi}))"
    return (
        f"(CASE WHEN {level} = 1 AND {level} = n_levels THEN 1.0 WHEN {level} = 1 THEN {fhi} "
        f"WHEN {level} = n_levels THEN {slo} WHEN {lo} >= 0 THEN {slo} - {shi} ELSE {fhi} - {flo} END)"
    )


PREDICTION = "(1 + CAST(len(list_filter(range(1, n_levels), lambda r: r + 0.5 < -chi)) AS INT))"

TABLE_EXTENTS_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT rating_id) AS n_messages, count(DISTINCT user_id) AS n_users,
       count(DISTINCT artist_id) AS n_artists, max(user_id) AS max_user_id, max(artist_id) AS max_artist_id,
       min(rating) AS min_rating, max(rating) AS max_rating, min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM song_ratings
"""

RESCALE_RATINGS_SQL = f"WITH {VALID} SELECT rating_id, rating, level FROM lv"

ORDINAL_THRESHOLDS_SQL = f"""
WITH {VALID},
grid AS (SELECT unnest(range(1, (SELECT max(n_levels) FROM lv) + 1)) AS level)
SELECT CAST(g.level AS INT) AS level,
       CASE WHEN g.level > 1 THEN g.level - 0.5 END AS lower,
       CASE WHEN g.level < (SELECT max(n_levels) FROM lv) THEN g.level + 0.5 END AS upper,
       count(l.rating_id) AS n_ratings
FROM grid g LEFT JOIN lv l ON l.level = g.level GROUP BY g.level
"""

USER_ACTIVITY_SQL = f"""
WITH {VALID}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT artist_id) AS n_artists, avg(rating) AS mean_rating,
       min(rated_at) AS first_rated, max(rated_at) AS last_rated
FROM valid GROUP BY user_id
"""

ARTIST_GENRE_PROFILE_SQL = f"""
WITH {VALID},
j AS (SELECT l.*, CASE WHEN coalesce(lower(trim(a.genre)), '') = '' THEN 'unknown' ELSE lower(trim(a.genre)) END AS genre
      FROM lv l LEFT JOIN artists a USING (artist_id)),
pl AS (SELECT genre, level, count(*)::DOUBLE AS c FROM j GROUP BY ALL),
ent AS (SELECT genre, greatest(0.0, -sum(c / t * log2(c / t))) AS level_entropy
        FROM (SELECT *, sum(c) OVER (PARTITION BY genre) AS t FROM pl) GROUP BY genre)
SELECT genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(level) AS mean_level, e.level_entropy
FROM j JOIN ent e USING (genre) GROUP BY genre, e.level_entropy
"""

FIRST_ROWS_SQL = f"""
WITH {VALID}
SELECT CAST(row_number() OVER (ORDER BY received_at, rating_id) AS INT) AS position, rating_id, user_id, artist_id, rating
FROM valid ORDER BY received_at, rating_id LIMIT 2000
"""

EXPAND_ORDINAL_SQL = f"""
WITH {VALID}
SELECT rating_id, CAST(k AS INT) AS k, CAST(level > k AS INT) AS y
FROM (SELECT rating_id, level, unnest(range(1, n_levels)) AS k FROM lv)
"""

VALIDATE_RATINGS_SQL = """
WITH msgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS rn_ FROM song_ratings) WHERE rn_ = 1),
valid AS (SELECT * FROM msgs WHERE rating BETWEEN 0 AND 100),
checks AS (
  SELECT 'resent_rows' AS "check", (SELECT count(*) - count(DISTINCT rating_id) FROM song_ratings) AS n
  UNION ALL SELECT 'null_rating', (SELECT count(*) FROM msgs WHERE rating IS NULL)
  UNION ALL SELECT 'out_of_range', (SELECT count(*) FROM msgs WHERE rating < 0 OR rating > 100)
  UNION ALL SELECT 'unknown_user', (SELECT count(*) FROM valid WHERE user_id NOT IN (SELECT entity_id FROM rating_model WHERE entity = 'user'))
  UNION ALL SELECT 'unknown_artist', (SELECT count(*) FROM valid WHERE artist_id NOT IN (SELECT entity_id FROM rating_model WHERE entity = 'artist'))
  UNION ALL SELECT 'duplicate_model_ids', (SELECT count(*) FROM (SELECT entity, entity_id FROM rating_model GROUP BY ALL HAVING count(*) > 1))
  UNION ALL SELECT 'bad_factor_length', (SELECT count(*) FROM rating_model WHERE entity IN ('user', 'artist') AND (factors IS NULL OR len(factors) <> 2))
  UNION ALL SELECT 'null_bias', (SELECT count(*) FROM rating_model WHERE bias IS NULL))
SELECT "check", CAST(n AS BIGINT) AS n FROM checks
"""

SCORE_SONG_RATINGS_SQL = f"""
WITH {VALID}, {MODEL}
SELECT rating_id, user_id, artist_id, level, chi, {PREDICTION} AS prediction, ln(greatest({_prob("norm")}, 1e-300)) AS log_p
FROM scored
"""

CLASS_PROBABILITIES_SQL = f"""
WITH {VALID}, {MODEL},
ex AS (SELECT rating_id, chi, n_levels, unnest(range(1, n_levels + 1)) AS lv FROM scored)
SELECT rating_id, CAST(lv AS INT) AS level, {_prob("norm", "lv")} AS p FROM ex
"""

LOG_LIKELIHOOD_SQL = f"""
WITH {VALID}, {MODEL}
SELECT user_id, count(*) AS n, sum(ln(greatest({_prob("norm")}, 1e-300))) AS loglik FROM scored GROUP BY user_id
"""

_DENS = "exp(-({x}) * ({x}) / 2.0) / sqrt(2 * pi())"
_Q = (
    f"((CASE WHEN level < n_levels THEN {_DENS.format(x='level + 0.5 + chi')} ELSE 0.0 END)"
    f" - (CASE WHEN level > 1 THEN {_DENS.format(x='level - 0.5 + chi')} ELSE 0.0 END))"
    f" / greatest({_prob('norm')}, 1e-300)"
)

FACTOR_GRADIENTS_SQL = f"""
WITH {VALID}, {MODEL},
qs AS (SELECT s.*, {_Q} AS q FROM scored s),
uv AS (SELECT q.*, coalesce(u.u, [0.0, 0.0]) AS uu, coalesce(v.v, [0.0, 0.0]) AS vv
       FROM qs q LEFT JOIN users_ u USING (user_id) LEFT JOIN artists_ v USING (artist_id))
SELECT 'user' AS entity, user_id AS entity_id, [sum(q * vv[1]), sum(q * vv[2])] AS grad_factors, sum(q) AS grad_bias FROM uv GROUP BY user_id
UNION ALL
SELECT 'artist', artist_id, [sum(q * uu[1]), sum(q * uu[2])], sum(q) FROM uv GROUP BY artist_id
UNION ALL
SELECT 'global', 0, NULL, coalesce(sum(q), 0.0) FROM uv
"""

RATING_MODEL_METRICS_SQL = f"""
WITH {VALID}, {MODEL},
p AS (SELECT s.*, {PREDICTION} AS prediction FROM scored s)
{" UNION ALL ".join(
    f"SELECT '{lk}' AS link, count(*) AS n, avg(CAST(prediction = level AS DOUBLE)) AS accuracy, "
    f"sqrt(avg(power(prediction - level, 2))) AS rmse, sum(ln(greatest({_prob(lk)}, 1e-300))) AS loglik FROM p"
    for lk in ("norm", "log", "gumbel", "r_gumbel"))}
"""

LINEAR_BASELINE_SQL = f"""
WITH {VALID}, j AS (SELECT l.level::DOUBLE AS y, a.popularity AS x FROM lv l JOIN artists a USING (artist_id))
SELECT count(*) AS n,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) ELSE avg(y) END AS intercept,
       CASE WHEN var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM j
"""

CLASS_HISTOGRAM_SQL = f"""
WITH {VALID}, j AS (SELECT l.level, a.popularity AS x FROM lv l JOIN artists a USING (artist_id)),
e AS (SELECT level, min(x) AS lo, max(x) AS hi FROM j GROUP BY level),
ed AS (SELECT level, list_transform(range(0, 10), lambda i: lo + i * ((hi - lo) / 10.0)) || [hi] AS edges FROM e),
b AS (SELECT j.level, least(10, len(list_filter(ed.edges, lambda t: j.x >= t))) AS bin FROM j JOIN ed USING (level)),
c AS (SELECT level, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT level, edges, unnest(range(1, 11)) AS bin FROM ed)
SELECT CAST(g.level AS INT) AS level, CAST(g.bin AS INT) AS bin, g.edges[g.bin] AS lower, g.edges[g.bin + 1] AS upper,
       coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN c USING (level, bin)
"""

INGEST_SONG_RATINGS_SQL = """
WITH msgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS rn_ FROM song_ratings) WHERE rn_ = 1)
SELECT rating_id, user_id, artist_id, rating, rated_at, received_at, lower(trim(platform)) AS platform, review
FROM msgs WHERE rating BETWEEN 0 AND 100
"""

STREAM_RATING_UPSERT_SQL = """
WITH msgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS rn_ FROM song_ratings) WHERE rn_ = 1),
valid AS (SELECT * FROM msgs WHERE rating BETWEEN 0 AND 100),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id, artist_id ORDER BY rated_at DESC, rating_id DESC) AS r,
                  count(*) OVER (PARTITION BY user_id, artist_id) AS n_ratings FROM valid)
SELECT user_id, artist_id, rating_id, rating, rated_at, n_ratings FROM ranked WHERE r = 1
"""

STREAM_ARTIST_HOURLY_SQL = """
WITH msgs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rating_id ORDER BY received_at) AS rn_ FROM song_ratings) WHERE rn_ = 1),
valid AS (SELECT * FROM msgs WHERE rating BETWEEN 0 AND 100),
ordered AS (SELECT *, max(rated_at) OVER (ORDER BY received_at, rating_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_ FROM valid),
kept AS (SELECT * FROM ordered WHERE before_ IS NULL OR NOT (before_ > rated_at + INTERVAL 10 DAYS))
SELECT artist_id, date_trunc('hour', rated_at) AS hour, count(*) AS n_ratings, avg(rating) AS mean_rating FROM kept GROUP BY ALL
"""

STREAM_SCORE_RATINGS_SQL = f"""
WITH {VALID.replace("r.raw_level - m.lo + 1 AS level, m.hi - m.lo + 1 AS n_levels", "r.raw_level + 1 AS level, 6 AS n_levels")}, {MODEL}
SELECT rating_id, level, chi, {PREDICTION} AS prediction FROM scored
"""
