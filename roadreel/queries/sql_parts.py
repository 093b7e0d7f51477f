"""Common table expressions shared by the queries' plain SQL statements, in DuckDB's dialect.

They use as-of joins and recursion where the operators use bucketed windows, so the two
implementations cross-check each other.
"""

from collections.abc import Mapping, Sequence

from roadreel.topics import KNOWN_TOPICS, SENSOR_FIELDS, get_topics

ROW = "f.bag_path, f.seq, f.dataset, f.stamp_ns"
CAMERA_SIDE = "regexp_extract(topic, '^/([a-z]+)_camera', 1)"
IS_VALID_FIX = "status >= 0 AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180"


def is_kind(*kinds: str) -> str:
    return f"topic IN {list(get_topics(*kinds))}"


def has_swapped_cameras(path: str) -> str:
    return f"split_part({path}, '/', -1) GLOB '2016-10-25*.bag'"


def seconds_to_nanos(seconds: str) -> str:
    return f"CASE WHEN {seconds} BETWEEN 0 AND 4294967296 THEN trunc({seconds} * 1e9)::BIGINT END"


def sensors(source: str = "messages") -> str:
    """Build the ``frames`` CTE and a ``<kind>_samples`` CTE for each sensor.

    ``first_<kind>`` and ``last_<kind>`` deduplicate the samples by dataset and timestamp.
    """
    ctes = [f"frames AS (SELECT * FROM {source} WHERE {is_kind('camera')})"]
    for kind, fields in SENSOR_FIELDS.items():
        select_list = ", ".join(
            f"m.{kind}.{field} AS {column}" for column, field in fields.items()
        )
        ctes.append(f"""{kind}_samples AS (
            SELECT dataset, stamp_ns, topic, bag_path, seq, received_at, {select_list}
            FROM {source} m WHERE {is_kind(kind)})""")
        for prefix, direction in (("first", "ASC"), ("last", "DESC")):
            ctes.append(
                f"""{prefix}_{kind} AS (
                SELECT * FROM {kind}_samples QUALIFY row_number() OVER (
                    PARTITION BY dataset, stamp_ns
                    ORDER BY topic {direction}, bag_path {direction}, seq {direction}) = 1)"""
            )
    return ",\n".join(ctes)


def asof_join_before(kind: str, alias: str) -> str:
    """Build an as-of join from each row of ``f`` to the latest sample strictly before it."""
    return f"""ASOF LEFT JOIN last_{kind} {alias}
        ON f.dataset = {alias}.dataset AND f.stamp_ns > {alias}.stamp_ns"""


def asof_join_after(kind: str, alias: str) -> str:
    """Build an as-of join from each row of ``f`` to the earliest sample at or after it."""
    return f"""ASOF LEFT JOIN first_{kind} {alias}
        ON f.dataset = {alias}.dataset AND f.stamp_ns <= {alias}.stamp_ns"""


BRACKET_JOINS = f"""
    {asof_join_before("steering", "s0")} {asof_join_after("steering", "s1")}
    {asof_join_before("gps", "g0")} {asof_join_after("gps", "g1")}"""


def estimated(
    source: str, fields: Mapping[str, Sequence[str]], unknown: str = "0.0"
) -> str:
    """Build the ``estimated`` CTE, which interpolates each field at every row's timestamp."""
    select_exprs, joins = [], []
    for kind, field in ((kind, field) for kind in fields for field in fields[kind]):
        samples = f"(SELECT dataset, stamp_ns AS t, {field} AS v FROM last_{kind} WHERE NOT isnan(v))"
        before, after = f"{field}_0", f"{field}_1"
        joins.append(
            f"""
            ASOF LEFT JOIN {samples} {before} ON f.dataset = {before}.dataset AND f.stamp_ns >= {before}.t
            ASOF LEFT JOIN {samples} {after} ON f.dataset = {after}.dataset AND f.stamp_ns < {after}.t"""
        )
        select_exprs.append(f"""CASE
            WHEN {before}.t IS NULL THEN {unknown}
            WHEN {before}.t = f.stamp_ns OR {after}.t IS NULL THEN {before}.v
            ELSE {before}.v + ({after}.v - {before}.v) * ((f.stamp_ns - {before}.t) / ({after}.t - {before}.t))
            END AS {field}""")
    return f"estimated AS (SELECT f.*, {', '.join(select_exprs)} FROM {source} f {''.join(joins)})"


# ``judged`` CTE: steering samples with the next frame and its gear state. Requires ``sensors``.
GATE_SAMPLES = f"""
instants AS (SELECT dataset, stamp_ns, min(topic) AS topic FROM frames GROUP BY ALL),
geared AS (SELECT f.*, g.gear_state FROM instants f {asof_join_before("gear", "g")}),
judged AS (
    SELECT s.*, f.stamp_ns AS frame_ns, f.topic AS frame_topic, f.gear_state
    FROM steering_samples s
    ASOF LEFT JOIN geared f ON s.dataset = f.dataset AND s.stamp_ns < f.stamp_ns)"""


def gate(min_speed: int = 1) -> str:
    """Build the ``runs`` (run lengths of passing samples) and ``gated`` (flagged frames) CTEs.

    Requires ``GATE_SAMPLES``.
    """
    return f"""
    stretches AS (
        SELECT *, coalesce(speed < {min_speed} OR gear_state <= 2, false) AS bad,
               sum(bad::INT) OVER (PARTITION BY dataset ORDER BY stamp_ns, bag_path, seq) AS stretch
        FROM judged WHERE frame_ns IS NOT NULL),
    runs AS (
        SELECT *, sum((NOT bad)::INT) OVER (
            PARTITION BY dataset, stretch ORDER BY stamp_ns, bag_path, seq)::BIGINT AS run
        FROM stretches),
    last_run AS (SELECT r.* FROM runs r SEMI JOIN last_steering USING (bag_path, seq)),
    gated AS (
        SELECT f.*, coalesce(r.run, 0) AS run_length, run_length > 10 AS kept
        FROM frames f {asof_join_before("run", "r")})"""


GATED = f"{GATE_SAMPLES}, {gate()}"

# ``files`` CTE: the catalog with ``status`` and ``swapped`` columns. Requires WITH RECURSIVE.
FILES = f"""
scans AS (
    SELECT DISTINCT ON (bag_path) *, {seconds_to_nanos("start_s")} AS start_ns, {seconds_to_nanos("end_s")} AS end_ns
    FROM bag_infos),
timed AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY bag_path) AS turn
    FROM scans WHERE start_ns IS NOT NULL AND end_ns IS NOT NULL),
visits(dataset, turn, bag_path, admitted, lo, hi) AS (
    SELECT dataset, turn, bag_path, true, start_ns, end_ns FROM timed WHERE turn = 1
    UNION ALL
    SELECT t.dataset, t.turn, t.bag_path,
           t.start_ns - 600000000000 <= hi AND lo <= t.end_ns + 600000000000 AS near,
           IF(near, least(lo, t.start_ns), lo), IF(near, greatest(hi, t.end_ns), hi)
    FROM visits v JOIN timed t ON t.dataset = v.dataset AND t.turn = v.turn + 1),
files AS (
    SELECT s.*,
           CASE WHEN admitted THEN 'admitted' WHEN NOT admitted THEN 'orphan' ELSE 'untimed' END
               AS status,
           bool_or({has_swapped_cameras("s.bag_path")}) OVER (PARTITION BY s.dataset) AS swapped,
           coalesce(list_contains([t.topic FOR t IN topics], '/fix'), false) AS has_new_gps
    FROM scans s LEFT JOIN visits v ON v.bag_path = s.bag_path)"""

# ``combined`` CTE: the corrected messages from the admitted files. Requires ``FILES``.
COMBINED = f"""
marked AS (
    SELECT m.*, swapped AND {is_kind("camera")} AND {CAMERA_SIDE} != 'right' AS miswired
    FROM messages m JOIN files f ON f.bag_path = m.bag_path
    WHERE status = 'admitted' AND topic IN {list(KNOWN_TOPICS)}
      AND NOT (has_new_gps AND topic = '/vehicle/gps/fix')),
combined AS (
    SELECT * REPLACE (
        CASE WHEN NOT miswired THEN topic
             WHEN topic LIKE '/left%' THEN replace(topic, 'left', 'center')
             ELSE replace(topic, 'center', 'left') END AS topic,
        CASE WHEN miswired AND frame_id = 'left_camera' THEN 'center_camera'
             WHEN miswired AND frame_id = 'center_camera' THEN 'left_camera'
             ELSE frame_id END AS frame_id)
    FROM marked)"""
