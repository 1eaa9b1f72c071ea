"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each constant is a standalone query over views named like the input tables
(``movie_lines``, ``ratings``, ``tags``, ``app_logs``, ``user_factors``,
``movie_factors``). They restate each job's rules independently of the Spark
code, and the tests compare the two.
"""

from __future__ import annotations

# Characters trimmed at both ends of every field: code points up to U+0020.
_TRIM = r"'^[\x00-\x20]+|[\x00-\x20]+$'"
_INT = r"'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def _int32(x: str) -> str:
    return (f"(regexp_full_match({x}, {_INT}) AND "
            f"TRY_CAST({x} AS BIGINT) BETWEEN -2147483648 AND 2147483647)")


VALID_RATINGS = """valid_ratings AS (
  SELECT uid, mid, score, timestamp FROM ratings
  WHERE uid IS NOT NULL AND mid IS NOT NULL AND score IS NOT NULL AND timestamp IS NOT NULL)"""

VALID_TAGS = f"""valid_tags AS (
  SELECT uid, mid, regexp_replace(tag, {_TRIM}, '', 'g') AS tag, timestamp FROM tags
  WHERE uid IS NOT NULL AND mid IS NOT NULL AND tag IS NOT NULL AND timestamp IS NOT NULL)"""

CATALOG = f"""catalog_lines AS (
  SELECT value, row_number() OVER () AS pos,
         list_transform(string_split(value, '^'), lambda x: regexp_replace(x, {_TRIM}, '', 'g')) AS f
  FROM movie_lines),
valid_lines AS (
  SELECT pos, CAST(f[1] AS BIGINT) AS mid, f FROM catalog_lines
  WHERE len(f) >= 10 AND {_int32('f[1]')}),
catalog AS (
  SELECT mid, f[2] AS name, f[3] AS descri, f[4] AS timelong, f[5] AS issue, f[6] AS shoot,
         f[7] AS language, f[8] AS genres, f[9] AS actors, f[10] AS directors
  FROM valid_lines QUALIFY row_number() OVER (PARTITION BY mid ORDER BY pos DESC) = 1)"""

GENRE_LABELS = """labels AS (
  SELECT * FROM (VALUES ('Action'), ('Adventure'), ('Animation'), ('Comedy'), ('Crime'),
    ('Documentary'), ('Drama'), ('Family'), ('Fantasy'), ('Foreign'), ('History'), ('Horror'),
    ('Music'), ('Mystery'), ('Romance'), ('Science'), ('Tv'), ('Thriller'), ('War'), ('Western'))
    AS t(genre)),
matches AS (
  SELECT l.genre, c.mid FROM catalog c JOIN labels l
  ON c.genres <> '' AND contains(lower(c.genres), lower(l.genre)))"""

EVENTS = f"""qualifying AS (
  SELECT log_offset, logged_at,
         regexp_replace(split_part(value, 'MOVIE_RATING_PREFIX:', 2), {_TRIM}, '', 'g') AS payload
  FROM app_logs WHERE value IS NOT NULL AND contains(value, 'MOVIE_RATING_PREFIX:')),
payload_fields AS (
  SELECT *, list_transform(string_split(payload, '|'), lambda x: regexp_replace(x, {_TRIM}, '', 'g')) AS f
  FROM qualifying),
checked AS (
  SELECT *, coalesce(len(f) >= 4 AND {_int32('f[1]')} AND {_int32('f[2]')}
         AND regexp_full_match(f[4], {_INT}) AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
         AND regexp_full_match(f[3], {_DEC}) AND isfinite(TRY_CAST(f[3] AS DOUBLE)), false) AS ok
  FROM payload_fields),
events AS (
  SELECT log_offset, logged_at, TRY_CAST(f[1] AS BIGINT) AS uid, TRY_CAST(f[2] AS BIGINT) AS mid,
         TRY_CAST(f[3] AS DOUBLE) AS score, TRY_CAST(f[4] AS BIGINT) AS timestamp
  FROM checked WHERE ok)"""


def _ym(col: str) -> str:
    return f"(year(make_timestamp({col} * 1000000)) * 100 + month(make_timestamp({col} * 1000000)))"


MOVIE_POPULARITY = f"""WITH {VALID_RATINGS}
SELECT mid, count(*) AS count FROM valid_ratings GROUP BY mid"""

AVERAGE_SCORES = f"""WITH {VALID_RATINGS}
SELECT mid, avg(score) AS avg FROM valid_ratings GROUP BY mid"""

RATING_YEARMONTH = f"""WITH {VALID_RATINGS}
SELECT uid, mid, score, timestamp, CAST({_ym('timestamp')} AS INTEGER) AS yearmonth FROM valid_ratings"""

MONTHLY_POPULARITY = f"""WITH {VALID_RATINGS}
SELECT CAST({_ym('timestamp')} AS INTEGER) AS yearmonth, mid, count(*) AS count
FROM valid_ratings GROUP BY 1, 2 ORDER BY yearmonth DESC, count DESC, mid"""

MONTHLY_AVERAGE_SCORES = f"""WITH {VALID_RATINGS}
SELECT CAST({_ym('timestamp')} AS INTEGER) AS yearmonth, mid, count(*) AS n_ratings, avg(score) AS avg_score
FROM valid_ratings GROUP BY 1, 2"""

TOP_MOVIES_PER_MONTH = f"""WITH {VALID_RATINGS},
monthly AS (SELECT CAST({_ym('timestamp')} AS INTEGER) AS yearmonth, mid, count(*) AS count
            FROM valid_ratings GROUP BY 1, 2)
SELECT yearmonth, CAST(row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, mid) AS INTEGER) AS rank,
       mid, count
FROM monthly QUALIFY rank <= 10"""

USER_RATING_SUMMARY = f"""WITH {VALID_RATINGS}
SELECT uid, count(*) AS n_ratings, count(DISTINCT mid) AS n_movies, avg(score) AS avg_score,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM valid_ratings GROUP BY uid"""

LATEST_RATING_PER_PAIR = f"""WITH {VALID_RATINGS}
SELECT uid, mid, arg_max(score, (timestamp, score)) AS score, max(timestamp) AS timestamp, count(*) AS n_rows
FROM valid_ratings GROUP BY uid, mid"""

DUPLICATE_RATINGS_REPORT = f"""WITH {VALID_RATINGS}
SELECT uid, mid, count(*) AS n_rows, count(*) - count(DISTINCT (score, timestamp)) AS n_exact,
       count(DISTINCT score) AS n_scores, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM valid_ratings GROUP BY uid, mid HAVING count(*) >= 2"""

SCORE_DISTRIBUTION = """SELECT score, count(*) AS n_rows, count(DISTINCT uid) AS n_users,
       coalesce(score IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0), false) AS in_range
FROM ratings GROUP BY score"""

LOAD_RATINGS = f"""WITH {VALID_RATINGS} SELECT * FROM valid_ratings"""

LOAD_TAGS = f"""WITH {VALID_TAGS} SELECT * FROM valid_tags"""

TAGS_PER_MOVIE = f"""WITH {VALID_TAGS},
d AS (SELECT DISTINCT mid, tag FROM valid_tags WHERE tag <> '')
SELECT mid, array_to_string(list_sort(list(tag)), '|') AS tags, CAST(count(*) AS INTEGER) AS n_tags
FROM d GROUP BY mid"""

TAG_USAGE_SUMMARY = f"""WITH {VALID_TAGS},
n AS (SELECT *, lower(tag) AS norm FROM valid_tags WHERE tag <> '')
SELECT norm AS tag, count(*) AS n_uses, count(DISTINCT uid) AS n_users, count(DISTINCT mid) AS n_movies,
       count(DISTINCT tag) AS n_variants
FROM n GROUP BY norm"""

MOVIE_TOP_TAGS = f"""WITH {VALID_TAGS},
n AS (SELECT mid, lower(tag) AS norm, count(DISTINCT uid) AS n_users FROM valid_tags WHERE tag <> ''
      GROUP BY 1, 2)
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY n_users DESC, norm) AS INTEGER) AS rank,
       norm AS tag, n_users
FROM n QUALIFY rank <= 5"""

LOAD_MOVIE_CATALOG = f"""WITH {CATALOG} SELECT * FROM catalog"""

QUARANTINE_CATALOG_LINES = f"""WITH {CATALOG}
SELECT value FROM catalog_lines WHERE pos NOT IN (SELECT pos FROM valid_lines)"""

CATALOG_DUPLICATE_IDS_REPORT = f"""WITH {CATALOG}
SELECT v.mid, count(*) AS n_lines, count(DISTINCT v.f[1:10]) AS n_versions,
       arg_max(v.f[2], v.pos) AS kept_name
FROM valid_lines v GROUP BY v.mid HAVING count(*) >= 2"""

CATALOG_WITH_SCORES = f"""WITH {CATALOG}, {VALID_RATINGS}
SELECT c.mid, c.name, c.genres, a.avg FROM catalog c
JOIN (SELECT mid, avg(score) AS avg FROM valid_ratings GROUP BY mid) a ON a.mid = c.mid"""

MATCH_GENRES = f"""WITH {CATALOG}, {GENRE_LABELS} SELECT genre, mid FROM matches"""

TOP_MOVIES_PER_GENRE = f"""WITH {CATALOG}, {GENRE_LABELS}, {VALID_RATINGS},
means AS (SELECT mid, avg(score) AS score FROM valid_ratings GROUP BY mid)
SELECT m.genre, CAST(row_number() OVER (PARTITION BY m.genre ORDER BY round(s.score, 9) DESC, m.mid) AS INTEGER)
       AS rank, m.mid, s.score
FROM matches m JOIN means s ON s.mid = m.mid QUALIFY rank <= 10"""

REFRESH_STATISTICS_TABLES = TOP_MOVIES_PER_GENRE

CATALOG_GENRE_INVENTORY = f"""WITH {CATALOG}, {GENRE_LABELS}, {VALID_RATINGS}
SELECT l.genre, count(m.mid) AS n_movies,
       count(m.mid) FILTER (WHERE m.mid IN (SELECT mid FROM valid_ratings)) AS n_rated
FROM labels l LEFT JOIN matches m ON m.genre = l.genre GROUP BY l.genre"""

GENRE_RATING_SUMMARY = f"""WITH {CATALOG}, {GENRE_LABELS}, {VALID_RATINGS}
SELECT m.genre, count(DISTINCT m.mid) AS n_movies, count(*) AS n_ratings, count(DISTINCT r.uid) AS n_users,
       avg(r.score) AS avg_score
FROM matches m JOIN valid_ratings r ON r.mid = m.mid GROUP BY m.genre"""

USER_GENRE_AFFINITY = f"""WITH {CATALOG}, {GENRE_LABELS}, {VALID_RATINGS}
SELECT r.uid, m.genre, count(*) AS n_ratings, avg(r.score) AS avg_score
FROM matches m JOIN valid_ratings r ON r.mid = m.mid GROUP BY r.uid, m.genre"""

GENRE_MONTHLY_TREND = f"""WITH {CATALOG}, {GENRE_LABELS}, {VALID_RATINGS}
SELECT CAST({_ym('r.timestamp')} AS INTEGER) AS yearmonth, m.genre, count(*) AS n_ratings,
       count(DISTINCT r.uid) AS n_users, avg(r.score) AS avg_score
FROM matches m JOIN valid_ratings r ON r.mid = m.mid GROUP BY 1, 2"""

GENRE_TERM_COUNTS = f"""WITH {CATALOG},
t AS (SELECT mid, unnest(regexp_split_to_array(lower(replace(genres, '|', ' ')), '\\s+')) AS term FROM catalog)
SELECT mid, term, CAST(count(*) AS INTEGER) AS count FROM t WHERE term <> '' GROUP BY mid, term"""

PARSE_RATING_EVENTS = f"""WITH {EVENTS} SELECT log_offset, uid, mid, score, timestamp FROM events"""

QUARANTINE_RATING_EVENTS = f"""WITH {EVENTS} SELECT log_offset, payload FROM checked WHERE NOT ok"""

LATE_EVENT_REPORT = f"""WITH {EVENTS},
l AS (SELECT CAST(floor(epoch(logged_at)) AS BIGINT) AS arrived, timestamp FROM events)
SELECT CAST(make_timestamp(arrived * 1000000) AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE arrived - timestamp > 3600) AS n_late, max(arrived - timestamp) AS max_lateness,
       count(*) FILTER (WHERE arrived - timestamp < 0) AS n_future
FROM l GROUP BY 1"""

RECENT_RATINGS = f"""WITH {VALID_RATINGS}, {EVENTS},
history AS (
  SELECT uid, mid, score, timestamp, 0 AS is_event, NULL::BIGINT AS log_offset FROM valid_ratings
  UNION ALL SELECT uid, mid, score, timestamp, 1, log_offset FROM events)
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, is_event DESC,
       log_offset DESC NULLS LAST, mid, score) AS INTEGER) AS rank, mid, score, timestamp
FROM history QUALIFY rank <= 20"""

ORPHAN_REFERENCE_REPORT = f"""WITH {CATALOG}, {VALID_RATINGS}, {VALID_TAGS}, {EVENTS},
refs AS (SELECT 'ratings' AS source, mid, uid FROM valid_ratings
         UNION ALL SELECT 'tags', mid, uid FROM valid_tags
         UNION ALL SELECT 'events', mid, uid FROM events)
SELECT source, mid, count(*) AS n_rows, count(DISTINCT uid) AS n_users
FROM refs WHERE mid NOT IN (SELECT mid FROM catalog) GROUP BY source, mid"""

PREDICT_RATINGS_FROM_FACTORS = f"""WITH {VALID_RATINGS},
pairs AS (SELECT DISTINCT uid, mid FROM valid_ratings)
SELECT p.uid, p.mid, list_sum(list_transform(list_zip(u.features, m.features), lambda x: x[1] * x[2])) AS prediction
FROM pairs p JOIN user_factors u ON u.uid = p.uid JOIN movie_factors m ON m.mid = p.mid"""

RMSE_FROM_FACTORS = f"""WITH {VALID_RATINGS},
scored AS (
  SELECT r.score - list_sum(list_transform(list_zip(u.features, m.features), lambda x: x[1] * x[2])) AS err
  FROM valid_ratings r JOIN user_factors u ON u.uid = r.uid JOIN movie_factors m ON m.mid = r.mid)
SELECT count(*) AS n, CASE WHEN count(*) > 0 THEN sqrt(avg(err * err)) END AS rmse FROM scored"""

SIMILAR_MOVIES_BY_FACTORS = """WITH v AS (
  SELECT mid, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM movie_factors),
u AS (SELECT * FROM v WHERE norm > 0),
pairs AS (
  SELECT a.mid, b.mid AS sim_mid,
         round(list_sum(list_transform(list_zip(a.features, b.features), lambda x: x[1] * x[2])) / (a.norm * b.norm), 9)
         AS score
  FROM u a JOIN u b ON a.mid <> b.mid)
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY score DESC, sim_mid) AS INTEGER) AS rank,
       sim_mid, score
FROM pairs WHERE score > 0.6"""

FORWARD_RATING_LOG_EVENTS = f"""WITH {EVENTS}
SELECT log_offset, regexp_replace(split_part(payload, '|', 1), {_TRIM}, '', 'g') AS record_key, payload
FROM qualifying"""

STREAM_PARSE_RATING_EVENTS = PARSE_RATING_EVENTS

APPEND_LIVE_RATINGS = f"""WITH {VALID_RATINGS}, {EVENTS}
SELECT uid, mid, score, timestamp, NULL::BIGINT AS log_offset FROM valid_ratings
UNION ALL SELECT uid, mid, score, timestamp, log_offset FROM events"""

DEDUPE_REDELIVERED_EVENTS = f"""WITH {EVENTS},
texts AS (SELECT e.*, a.value AS text FROM events e JOIN app_logs a ON a.log_offset = e.log_offset)
SELECT log_offset, uid, mid, score, timestamp FROM texts
QUALIFY row_number() OVER (PARTITION BY text ORDER BY log_offset) = 1"""

STREAM_MOVIE_RATING_STATS = f"""WITH {EVENTS}
SELECT mid, count(*) AS n_events, avg(score) AS avg_score FROM events GROUP BY mid"""

STREAM_HOURLY_MOVIE_COUNTS = f"""WITH {EVENTS}
SELECT make_timestamp((timestamp - (timestamp % 3600 + 3600) % 3600) * 1000000) AS window_start, mid,
       count(*) AS n_events, avg(score) AS avg_score
FROM events GROUP BY 1, 2"""

STREAM_TRENDING_MOVIES = f"""WITH {EVENTS},
starts AS (
  SELECT mid, timestamp - (timestamp % 900 + 900) % 900 - 900 * k AS start_s
  FROM events, (VALUES (0), (1), (2), (3)) AS t(k)),
counts AS (SELECT start_s, mid, count(*) AS n_events FROM starts GROUP BY 1, 2)
SELECT make_timestamp(start_s * 1000000) AS window_start,
       CAST(row_number() OVER (PARTITION BY start_s ORDER BY n_events DESC, mid) AS INTEGER) AS rank,
       mid, n_events
FROM counts QUALIFY rank <= 10"""

STREAM_GENRE_DAILY_COUNTS = f"""WITH {CATALOG}, {GENRE_LABELS}, {EVENTS}
SELECT CAST(make_timestamp(e.timestamp * 1000000) AS DATE) AS day, m.genre, count(*) AS n_events,
       count(DISTINCT e.uid) AS n_users, avg(e.score) AS avg_score
FROM events e JOIN matches m ON m.mid = e.mid GROUP BY 1, 2"""

STREAM_USER_SESSIONS = f"""WITH {EVENTS},
gaps AS (
  SELECT uid, mid, timestamp,
         CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY uid ORDER BY timestamp) <= 1800
              THEN 0 ELSE 1 END AS starts_session
  FROM events),
numbered AS (
  SELECT *, sum(starts_session) OVER (PARTITION BY uid ORDER BY timestamp, starts_session DESC
                                      ROWS UNBOUNDED PRECEDING) AS session_no
  FROM gaps)
SELECT uid, make_timestamp(min(timestamp) * 1000000) AS session_start,
       make_timestamp(max(timestamp) * 1000000) AS session_end, count(*) AS n_events,
       count(DISTINCT mid) AS n_movies
FROM numbered GROUP BY uid, session_no"""

MAINTAIN_RECENT_HISTORY = RECENT_RATINGS

_DOT = "list_sum(list_transform(list_zip({a}, {b}), lambda x: x[1] * x[2]))"

FACTOR_SIMS = """factor_vectors AS (
  SELECT mid, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM movie_factors),
unit_vectors AS (SELECT * FROM factor_vectors WHERE norm > 0),
sims AS (
  SELECT * FROM (
    SELECT a.mid, b.mid AS sim_mid,
           round(list_sum(list_transform(list_zip(a.features, b.features), lambda x: x[1] * x[2]))
                 / (a.norm * b.norm), 9) AS score
    FROM unit_vectors a JOIN unit_vectors b ON a.mid <> b.mid) WHERE score > 0.6)"""

RECOMMEND_FROM_FACTORS = f"""WITH {VALID_RATINGS},
u AS (SELECT * FROM user_factors WHERE uid IN (SELECT uid FROM valid_ratings)),
m AS (SELECT * FROM movie_factors WHERE mid IN (SELECT mid FROM valid_ratings)),
s AS (SELECT u.uid, m.mid, {_DOT.format(a="u.features", b="m.features")} AS score FROM u CROSS JOIN m)
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, mid) AS INTEGER) AS rank,
       mid, score
FROM s WHERE score > 0 QUALIFY rank <= 20"""

RECOMMEND_UNSEEN_FROM_FACTORS = f"""WITH {VALID_RATINGS},
s AS (SELECT u.uid, m.mid, {_DOT.format(a="u.features", b="m.features")} AS score
      FROM user_factors u CROSS JOIN movie_factors m
      WHERE NOT EXISTS (SELECT 1 FROM valid_ratings r WHERE r.uid = u.uid AND r.mid = m.mid))
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, mid) AS INTEGER) AS rank,
       mid, score
FROM s QUALIFY rank <= 20"""

_REALTIME_BASE = """history AS (
  SELECT uid, mid, score, timestamp, 0 AS is_event, NULL::BIGINT AS log_offset FROM valid_ratings
  UNION ALL SELECT uid, mid, score, timestamp, 1, log_offset FROM events),
triggers AS (SELECT uid, arg_max(mid, (timestamp, log_offset)) AS trigger_mid FROM events GROUP BY uid),
candidates AS (
  SELECT t.uid, s.sim_mid AS mid, s.score AS sim FROM triggers t JOIN sims s ON s.mid = t.trigger_mid
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.uid = t.uid AND h.mid = s.sim_mid)
  QUALIFY row_number() OVER (PARTITION BY t.uid ORDER BY round(s.score, 9) DESC, s.sim_mid) <= 20),
recent AS (
  SELECT uid, mid, score FROM history
  QUALIFY row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, is_event DESC,
                             log_offset DESC NULLS LAST, mid, score) <= 20),
evidence AS (
  SELECT c.uid, c.mid, s.score AS sim, r.score AS r_score
  FROM candidates c JOIN recent r ON r.uid = c.uid JOIN sims s ON s.mid = c.mid AND s.sim_mid = r.mid
  WHERE s.score > 0.7),
priorities AS (
  SELECT uid, mid, avg(sim * r_score)
         + log10(greatest(count(*) FILTER (WHERE r_score > 3), 1))
         - log10(greatest(count(*) FILTER (WHERE r_score <= 3), 1)) AS score
  FROM evidence GROUP BY uid, mid),
ranked AS (
  SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY round(score, 9) DESC, mid) AS INTEGER) AS rank,
         mid, score
  FROM priorities)"""

CANDIDATE_MOVIES = f"""WITH {VALID_RATINGS}, {EVENTS}, {FACTOR_SIMS},
history AS (SELECT uid, mid FROM valid_ratings UNION ALL SELECT uid, mid FROM events),
triggers AS (SELECT uid, arg_max(mid, (timestamp, log_offset)) AS trigger_mid FROM events GROUP BY uid),
candidates AS (
  SELECT t.uid, s.sim_mid AS mid, s.score AS sim FROM triggers t JOIN sims s ON s.mid = t.trigger_mid
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.uid = t.uid AND h.mid = s.sim_mid))
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY round(sim, 9) DESC, mid) AS INTEGER) AS rank,
       mid, sim
FROM candidates QUALIFY rank <= 20"""

REALTIME_RECOMMENDATIONS_BATCH = f"""WITH {VALID_RATINGS}, {EVENTS}, {FACTOR_SIMS}, {_REALTIME_BASE}
SELECT * FROM ranked"""

RUN_STREAMING_RECOMMENDER = f"""WITH {VALID_RATINGS}, {EVENTS}, {FACTOR_SIMS}, {_REALTIME_BASE}
SELECT t.uid, coalesce(list({{'mid': r.mid, 'score': r.score}} ORDER BY r.rank) FILTER (WHERE r.mid IS NOT NULL),
                       []) AS recs
FROM triggers t LEFT JOIN ranked r ON r.uid = t.uid GROUP BY t.uid"""

_TERMS = r"""terms AS (
  SELECT mid, term, CAST(count(*) AS INTEGER) AS count FROM (
    SELECT mid, unnest(regexp_split_to_array(lower(replace(genres, '|', ' ')), '\s+')) AS term FROM catalog)
  WHERE term <> '' GROUP BY mid, term),
n_items AS (SELECT count(*) AS n FROM catalog)"""

# Bucket of each genre term under 50 Murmur3 buckets (seed 42), as the hashed jobs use.
_BUCKETS = """buckets AS (
  SELECT * FROM (VALUES ('action', 40), ('adventure', 19), ('animation', 43), ('comedy', 49), ('crime', 9),
    ('documentary', 17), ('drama', 27), ('family', 23), ('fantasy', 13), ('fiction', 39), ('foreign', 46),
    ('history', 43), ('horror', 26), ('movie', 5), ('music', 49), ('musical', 18), ('mystery', 4),
    ('romance', 28), ('sci-fi', 46), ('science', 44), ('thriller', 36), ('tv', 0), ('war', 12),
    ('western', 48)) AS t(term, bucket)),
hashed AS (
  SELECT t.mid, b.bucket, CAST(sum(t.count) AS INTEGER) AS tf FROM terms t JOIN buckets b ON b.term = t.term
  GROUP BY t.mid, b.bucket)"""


def _cosine_pairs(feature: str, tf: str, source: str, threshold: str = "0.6") -> str:
    return f"""doc_freq AS (SELECT {feature}, count(*) AS df FROM {source} GROUP BY {feature}),
weights AS (
  SELECT s.mid, s.{feature}, s.{tf} * ln((n.n + 1.0) / (d.df + 1.0)) AS w
  FROM {source} s JOIN doc_freq d ON d.{feature} = s.{feature} CROSS JOIN n_items n),
norms AS (SELECT mid, sqrt(sum(w * w)) AS norm FROM weights GROUP BY mid),
dots AS (
  SELECT a.mid, b.mid AS sim_mid, sum(a.w * b.w) AS dot
  FROM weights a JOIN weights b ON a.{feature} = b.{feature} AND a.mid <> b.mid GROUP BY 1, 2),
content_sims AS (
  SELECT * FROM (
    SELECT d.mid, d.sim_mid, round(d.dot / (na.norm * nb.norm), 9) AS score
    FROM dots d JOIN norms na ON na.mid = d.mid JOIN norms nb ON nb.mid = d.sim_mid
    WHERE na.norm > 0 AND nb.norm > 0) WHERE score > {threshold})"""


_RANKED_CONTENT = """SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY score DESC, sim_mid) AS INTEGER) AS rank,
       sim_mid, score
FROM content_sims"""

SIMILAR_MOVIES_BY_CONTENT = f"""WITH {CATALOG}, {_TERMS}, {_cosine_pairs("term", "count", "terms")}
{_RANKED_CONTENT}"""

HASHED_GENRE_TERM_FREQUENCIES = f"""WITH {CATALOG}, {_TERMS}, {_BUCKETS} SELECT mid, bucket, tf FROM hashed"""

GENRE_TFIDF = f"""WITH {CATALOG}, {_TERMS}, {_BUCKETS},
doc_freq AS (SELECT bucket, count(*) AS df FROM hashed GROUP BY bucket)
SELECT h.mid, h.bucket, h.tf, d.df, h.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS weight
FROM hashed h JOIN doc_freq d ON d.bucket = h.bucket CROSS JOIN n_items n"""

REFRESH_CONTENT_RECOMMENDATIONS = f"""WITH {CATALOG}, {_TERMS}, {_BUCKETS}, {_cosine_pairs("bucket", "tf", "hashed")}
{_RANKED_CONTENT}"""

REALTIME_RECOMMENDATIONS_CONTENT = f"""WITH {CATALOG}, {_TERMS}, {_BUCKETS},
{_cosine_pairs("bucket", "tf", "hashed")},
sims AS (SELECT * FROM content_sims), {VALID_RATINGS}, {EVENTS}, {_REALTIME_BASE}
SELECT * FROM ranked"""

SIMILARITY_AGREEMENT = f"""WITH {CATALOG}, {_TERMS}, {_BUCKETS}, {_cosine_pairs("bucket", "tf", "hashed")},
{FACTOR_SIMS},
factor_top AS (
  SELECT mid, sim_mid FROM sims
  QUALIFY row_number() OVER (PARTITION BY mid ORDER BY score DESC, sim_mid) <= 10),
content_top AS (
  SELECT mid, sim_mid FROM content_sims
  QUALIFY row_number() OVER (PARTITION BY mid ORDER BY score DESC, sim_mid) <= 10),
pairs AS (
  SELECT coalesce(f.mid, c.mid) AS mid, f.sim_mid IS NOT NULL AS f, c.sim_mid IS NOT NULL AS c
  FROM factor_top f FULL OUTER JOIN content_top c ON c.mid = f.mid AND c.sim_mid = f.sim_mid)
SELECT mid, count(*) FILTER (WHERE f) AS n_factor, count(*) FILTER (WHERE c) AS n_content,
       count(*) FILTER (WHERE f AND c) AS n_common, count(*) FILTER (WHERE f AND c) / count(*) AS jaccard
FROM pairs WHERE mid IN (SELECT mid FROM catalog) GROUP BY mid"""


MOVIES_LIKED_TOGETHER = f"""WITH {VALID_RATINGS},
likes AS (
  SELECT uid, mid FROM valid_ratings
  QUALIFY row_number() OVER (PARTITION BY uid, mid ORDER BY timestamp DESC, score DESC) = 1 AND score > 3),
sizes AS (SELECT mid, count(*) AS n FROM likes GROUP BY mid),
pairs AS (
  SELECT x.mid, y.mid AS sim_mid, count(*) AS n_both FROM likes x JOIN likes y ON x.uid = y.uid AND x.mid <> y.mid GROUP BY ALL),
scored AS (
  SELECT p.mid, sim_mid, n_both, n_both / sqrt(a.n::DOUBLE * b.n) AS score
  FROM pairs p JOIN sizes a ON a.mid = p.mid JOIN sizes b ON b.mid = sim_mid)
SELECT mid, CAST(row_number() OVER (PARTITION BY mid ORDER BY round(score, 9) DESC, sim_mid) AS INT) AS rank, sim_mid, n_both, score
FROM scored QUALIFY rank <= 20"""


SERVE_HOME_PAGE_LISTS = f"""WITH {CATALOG}, {VALID_RATINGS}, {EVENTS},
realtime AS ({REALTIME_RECOMMENDATIONS_BATCH}),
seen AS (SELECT uid, mid FROM valid_ratings UNION SELECT uid, mid FROM events),
users AS (SELECT uid FROM seen UNION SELECT uid FROM user_factors),
predicted AS (SELECT u.uid, m.mid, round({_DOT.format(a="u.features", b="m.features")}, 9) AS score
              FROM user_factors u CROSS JOIN movie_factors m),
popular AS (SELECT mid, count(*) AS n FROM valid_ratings GROUP BY mid),
offers AS (
  SELECT uid, mid, 1 AS turn, -rank AS worth, 'realtime' AS source FROM realtime
  UNION ALL SELECT uid, mid, 2, score, 'model' FROM predicted WHERE score > 0
  UNION ALL SELECT uid, mid, 3, n, 'popular' FROM users CROSS JOIN popular),
unseen AS (
  SELECT o.* FROM offers o SEMI JOIN catalog c ON c.mid = o.mid ANTI JOIN seen s ON s.uid = o.uid AND s.mid = o.mid
  QUALIFY row_number() OVER (PARTITION BY o.uid, o.mid ORDER BY turn) = 1)
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY turn, worth DESC, mid) AS INTEGER) AS rank, mid, source
FROM unseen QUALIFY rank <= 20"""

SEARCH_CATALOG = rf"""WITH {CATALOG}, {VALID_TAGS},
fields AS (
  SELECT mid, unnest([name, descri, timelong, issue, shoot, language, genres, actors, directors]) AS field FROM catalog
  UNION ALL SELECT DISTINCT mid, tag FROM valid_tags WHERE mid IN (SELECT mid FROM catalog)),
words AS (SELECT mid, unnest(regexp_extract_all(lower(field), '[\p{{L}}\p{{M}}\p{{N}}]+')) AS term FROM fields),
lengths AS (SELECT c.mid, count(w.term) AS d FROM catalog c LEFT JOIN words w ON w.mid = c.mid GROUP BY c.mid),
size AS (SELECT count(*) AS docs, avg(d) AS a FROM lengths),
occurrences AS (SELECT mid, term, count(*) AS f FROM words GROUP BY mid, term),
spread AS (SELECT term, count(*) AS n FROM occurrences GROUP BY term),
queries AS (SELECT DISTINCT lower(tag) AS query FROM valid_tags),
asked AS (SELECT DISTINCT query, unnest(regexp_extract_all(query, '[\p{{L}}\p{{M}}\p{{N}}]+')) AS term FROM queries),
scored AS (
  SELECT query, mid, sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * d / a))) AS score
  FROM asked JOIN occurrences USING (term) JOIN spread USING (term) JOIN lengths USING (mid) CROSS JOIN size
  GROUP BY query, mid)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, mid) AS INTEGER) AS rank, mid, score
FROM scored QUALIFY rank <= 10"""


def all_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "movie_popularity": MOVIE_POPULARITY,
        "average_scores": AVERAGE_SCORES,
        "rating_yearmonth": RATING_YEARMONTH,
        "monthly_popularity": MONTHLY_POPULARITY,
        "monthly_average_scores": MONTHLY_AVERAGE_SCORES,
        "top_movies_per_month": TOP_MOVIES_PER_MONTH,
        "user_rating_summary": USER_RATING_SUMMARY,
        "latest_rating_per_pair": LATEST_RATING_PER_PAIR,
        "movies_liked_together": MOVIES_LIKED_TOGETHER,
        "duplicate_ratings_report": DUPLICATE_RATINGS_REPORT,
        "score_distribution": SCORE_DISTRIBUTION,
        "tags_per_movie": TAGS_PER_MOVIE,
        "tag_usage_summary": TAG_USAGE_SUMMARY,
        "movie_top_tags": MOVIE_TOP_TAGS,
        "catalog_with_scores": CATALOG_WITH_SCORES,
        "match_genres": MATCH_GENRES,
        "top_movies_per_genre": TOP_MOVIES_PER_GENRE,
        "refresh_statistics_tables": REFRESH_STATISTICS_TABLES,
        "catalog_genre_inventory": CATALOG_GENRE_INVENTORY,
        "genre_rating_summary": GENRE_RATING_SUMMARY,
        "user_genre_affinity": USER_GENRE_AFFINITY,
        "genre_monthly_trend": GENRE_MONTHLY_TREND,
        "predict_ratings_from_factors": PREDICT_RATINGS_FROM_FACTORS,
        "rmse_from_factors": RMSE_FROM_FACTORS,
        "similar_movies_by_factors": SIMILAR_MOVIES_BY_FACTORS,
        "recommend_from_factors": RECOMMEND_FROM_FACTORS,
        "recommend_unseen_from_factors": RECOMMEND_UNSEEN_FROM_FACTORS,
    }
