"""DuckDB reference SQL for ``following``."""

from gapwatch.plans.common_sql import DEDUPLICATED_FRAMES

CAR_FOLLOWING_PAIRS = f"""
WITH frames AS {DEDUPLICATED_FRAMES}
SELECT recording_id, id, preceding_id AS leader_id, count(*) AS paired_frames,
       min(frame) AS first_frame, max(frame) AS last_frame, avg(dhw) AS mean_dhw,
       min(dhw) AS min_dhw,
       coalesce(max(closing * closing / (2 * dhw)) FILTER (closing > 0 AND dhw > 0), 0)
           AS max_needed_braking
FROM (SELECT a.*, abs(a.x_velocity) - abs(b.x_velocity) AS closing
      FROM frames a JOIN frames b
        ON b.recording_id = a.recording_id AND b.frame = a.frame AND b.id = a.preceding_id
      WHERE a.preceding_id NOT IN (0, a.id))
GROUP BY ALL
"""

BRAKING_RESPONSE_TIMES = f"""
WITH braking AS (SELECT * FROM {DEDUPLICATED_FRAMES} WHERE x_acceleration * sign(x_velocity) <= -2),
starts AS (
    SELECT * FROM braking a
    WHERE NOT EXISTS (FROM braking b WHERE b.recording_id = a.recording_id AND b.id = a.id
                                       AND b.frame = a.frame - 1))
SELECT a.recording_id, a.id, a.frame, a.ttc, a.preceding_id, max(b.frame) AS trigger_frame,
       (a.frame - trigger_frame) / 5 AS response_s
FROM starts a LEFT JOIN starts b
  ON b.recording_id = a.recording_id AND b.id = a.preceding_id
 AND a.preceding_id NOT IN (0, a.id) AND a.frame - b.frame BETWEEN 1 AND 15
GROUP BY a.recording_id, a.id, a.frame, a.ttc, a.preceding_id
"""

BRAKING_WAVES = f"""
WITH RECURSIVE responses AS ({BRAKING_RESPONSE_TIMES}),
waves AS (
    SELECT recording_id, id, frame, id AS member, frame AS member_frame, 0 AS steps
    FROM responses WHERE trigger_frame IS NULL
    UNION ALL
    SELECT w.recording_id, w.id, w.frame, r.id, r.frame, steps + 1
    FROM waves w JOIN responses r
      ON r.recording_id = w.recording_id AND preceding_id = member AND trigger_frame = member_frame)
SELECT recording_id, id, frame, count(*) AS onsets, count(DISTINCT member) AS vehicles,
       max(steps) AS depth, max(member_frame) AS last_frame
FROM waves GROUP BY ALL
"""

PLATOON_CHAINS = f"""
WITH RECURSIVE frames AS {DEDUPLICATED_FRAMES},
linked AS (
    SELECT a.recording_id, a.frame, a.id, b.id AS leader
    FROM frames a LEFT JOIN frames b
      ON b.recording_id = a.recording_id AND b.frame = a.frame
     AND b.id = if(a.preceding_id <> 0 AND a.thw > 0 AND a.thw < 3, a.preceding_id, NULL)),
members AS (
    SELECT recording_id, frame, id, id AS head_id, 0 AS depth FROM linked WHERE leader IS NULL
    UNION ALL
    SELECT l.recording_id, l.frame, l.id, head_id, depth + 1
    FROM members m JOIN linked l
      ON l.recording_id = m.recording_id AND l.frame = m.frame AND leader = m.id)
SELECT recording_id, frame, id, head_id, depth,
       nullif(count(head_id) OVER (PARTITION BY recording_id, frame, head_id), 0) AS platoon_size
FROM linked LEFT JOIN members USING (recording_id, frame, id)
"""
