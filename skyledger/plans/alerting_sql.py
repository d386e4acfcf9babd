"""DuckDB reference SQL for the queries in `alerting`."""

from skyledger.plans.shared_sql import LEVELS, READINGS, metres, rank

ALERT_EPISODES = f"""
WITH {READINGS},
marked AS (
    SELECT *, if(lag(rank) OVER own > 0
        AND observed_at <= lag(observed_at) OVER own + INTERVAL 60 MINUTE, 0, 1) AS opens
    FROM settled WINDOW own AS (PARTITION BY city ORDER BY observed_at)),
numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY city ORDER BY observed_at) AS episode
    FROM marked WHERE rank > 0)
SELECT city, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS reading_count,
    {LEVELS}[max(rank) + 1] AS peak_level,
    first(observed_at ORDER BY rank DESC, observed_at) AS peak_at,
    max(wind_speed_kmh) AS max_wind_kmh
FROM numbered GROUP BY city, episode"""

TIME_IN_ALERT = f"""
WITH {READINGS},
spans AS (
    SELECT city, rank, observed_at AS since, least(observed_at + INTERVAL 60 MINUTE,
        lead(observed_at) OVER (PARTITION BY city ORDER BY observed_at)) AS until
    FROM settled),
pieces AS (
    SELECT *, epoch_us(least(until, (observed_day + 1)::TIMESTAMPTZ))
        - epoch_us(greatest(since, observed_day::TIMESTAMPTZ)) AS micros
    FROM (SELECT *, unnest([since::DATE, since::DATE + 1]) AS observed_day FROM spans))
SELECT city, observed_day,
    sum(if(rank = 0, micros, 0)) / 1e6 AS normal_seconds,
    sum(if(rank = 1, micros, 0)) / 1e6 AS advisory_seconds,
    sum(if(rank = 2, micros, 0)) / 1e6 AS warning_seconds,
    sum(if(rank = 3, micros, 0)) / 1e6 AS severe_seconds
FROM pieces WHERE micros > 0 GROUP BY ALL"""

ALERT_CAUSES = f"""
WITH {READINGS},
alone AS (
    SELECT *, unnest([if(temperature_c > 0, 'heat', 'cold'), 'wind', 'precipitation', 'thunderstorm'])
            AS cause,
        unnest([
            {rank("temperature_c", "0", "0", "0")},
            {rank("0", "wind_speed_kmh", "0", "0")},
            {rank("0", "0", "precipitation_mm", "0")},
            {rank("0", "0", "0", "weather_code")}]) AS own_rank
    FROM usable WHERE rank > 0),
deciding AS (
    SELECT *, count(*) OVER (PARTITION BY ingest_seq) AS causes FROM alone WHERE own_rank = rank)
SELECT observed_at::DATE AS observed_day, alert_level, cause, count(*) AS reading_count,
    count(*) FILTER (causes = 1) AS sole_count, count(DISTINCT city) AS city_count
FROM deciding GROUP BY ALL"""

ALERT_NOTIFICATIONS = f"""
WITH RECURSIVE {READINGS},
alerts AS MATERIALIZED (
    SELECT city, observed_at, ingest_seq, alert_level, rank,
        row_number() OVER (PARTITION BY city ORDER BY observed_at DESC) AS remaining
    FROM settled WHERE rank > 0),
sent AS (
    SELECT city, min(observed_at) AS observed_at, arg_min(rank, observed_at) AS rank
    FROM alerts GROUP BY city
    UNION ALL
    SELECT a.city, min(a.observed_at), arg_min(a.rank, a.observed_at)
    FROM sent JOIN alerts a ON a.city = sent.city AND a.observed_at > sent.observed_at
    WHERE a.rank > sent.rank OR a.observed_at >= sent.observed_at + INTERVAL 3 HOUR
    GROUP BY a.city)
SELECT city, observed_at, ingest_seq, alert_level,
    CASE WHEN row_number() OVER own = 1 THEN 'first'
        WHEN rank > lag(rank) OVER own THEN 'escalation' ELSE 'reminder' END AS reason,
    remaining - lead(remaining, 1, 0) OVER own - 1 AS held_back
FROM sent JOIN alerts USING (city, observed_at, rank)
WINDOW own AS (PARTITION BY city ORDER BY observed_at)"""

ALERT_THRESHOLD_TRIAL = f"""
WITH {READINGS},
trials AS (
    SELECT unnest(['heat', 'cold', 'wind', 'precipitation']) AS hazard,
        unnest([25 + 2.5 * step, -5 - 2.5 * step, 20 + 10 * step, 2.5 * step])::DOUBLE AS threshold
    FROM range(11) steps(step)),
tried AS (
    SELECT *,
        CASE hazard WHEN 'heat' THEN temperature_c > threshold
            WHEN 'cold' THEN temperature_c < threshold
            WHEN 'wind' THEN wind_speed_kmh > threshold
            ELSE precipitation_mm > threshold END AS flagged
    FROM trials LEFT JOIN usable ON true)
SELECT hazard, threshold, count(*) FILTER (flagged) AS reading_count,
    count(DISTINCT city) FILTER (flagged) AS city_count,
    count(DISTINCT (city, observed_at::DATE)) FILTER (flagged) AS city_days,
    avg(flagged::INTEGER) AS flagged_share
FROM tried GROUP BY ALL"""

# Connected components: label each node with the smallest reachable node.
# `links(a, b)` must contain every edge in both directions and a self-loop for each node.
_COMPONENTS = """
reach AS (
    SELECT a AS root, a AS node FROM links GROUP BY a HAVING a = min(b)
    UNION SELECT root, b FROM reach JOIN links ON a = node WHERE b > root),
components AS (SELECT node, min(root) AS root FROM reach GROUP BY node)"""

ALERT_REGIONS = f"""
WITH RECURSIVE {READINGS},
cities AS (FROM latest WHERE rank > 0 AND latitude IS NOT NULL AND longitude IS NOT NULL),
links AS MATERIALIZED (
    SELECT p.city AS a, q.city AS b FROM cities p JOIN cities q ON {metres("p", "q")} <= 50000),
{_COMPONENTS}
SELECT city, alert_level, root AS region_name, count(*) OVER (PARTITION BY root) AS region_cities,
    {LEVELS}[max(rank) OVER (PARTITION BY root) + 1] AS region_level
FROM cities JOIN components ON node = city"""

STORM_SYSTEMS = f"""
WITH RECURSIVE {READINGS},
stormy AS (
    SELECT *, floor(latitude) AS north, (floor(longitude) % 360 + 360) % 360 AS east,
        floor(epoch_us(observed_at) / 3.6e9) AS hour
    FROM usable WHERE latitude IS NOT NULL AND longitude IS NOT NULL
        AND (wind_speed_kmh > 50 OR precipitation_mm > 5 OR weather_code IN (95, 96, 99))),
cells AS (SELECT north, east, hour, min(ingest_seq) AS node FROM stormy GROUP BY ALL),
links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b FROM cells p JOIN cells q
        ON q.hour BETWEEN p.hour - 1 AND p.hour + 1 AND abs(p.north - q.north) <= 1
        AND abs(p.east - q.east) IN (0, 1, 359)),
{_COMPONENTS}
SELECT root AS system_id, min(observed_at) AS started_at, max(observed_at) AS ended_at,
    count(*) AS reading_count, count(DISTINCT node) AS cell_count, count(DISTINCT city) AS city_count,
    max(wind_speed_kmh) AS max_wind_kmh
FROM stormy JOIN cells USING (north, east, hour) JOIN components USING (node) GROUP BY root"""
