-- Moves between units over the whole history, with shares per origin unit.
WITH nx AS (
    SELECT admission_id, room_id,
           lead(room_id) OVER (PARTITION BY admission_id ORDER BY transfer_date ASC NULLS FIRST,
                               transfer_time ASC NULLS FIRST, room_id ASC NULLS FIRST, bed ASC NULLS FIRST) AS next_room
    FROM transfers
),
mv AS (
    SELECT r1.unit_id AS from_unit, r2.unit_id AS to_unit
    FROM nx LEFT JOIN rooms r1 ON r1.room_id = nx.room_id LEFT JOIN rooms r2 ON r2.room_id = nx.next_room
    WHERE nx.next_room IS NOT NULL
),
agg AS (SELECT from_unit, to_unit, CAST(count(*) AS BIGINT) AS moves FROM mv GROUP BY from_unit, to_unit)
SELECT from_unit, to_unit, moves, CAST(moves AS DOUBLE) / sum(moves) OVER (PARTITION BY from_unit) AS share FROM agg
