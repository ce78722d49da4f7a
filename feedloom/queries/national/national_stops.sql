-- uses: dedup_steps
SELECT * EXCLUDE (me, step, winner) FROM dedup_steps WHERE step = 'same cell' AND me = winner
