-- Milestone rows with milestone_ts in 2017-10-01 .. 2017-12-31 23:59:59.
SELECT * FROM milestones
WHERE milestone_ts BETWEEN TIMESTAMPTZ '2017-10-01 00:00:00+00' AND TIMESTAMPTZ '2017-12-31 23:59:59+00'
