-- Occurrences of each white-space separated word in milestone descriptions.
SELECT word, count(*) AS n FROM (
    SELECT unnest(regexp_split_to_array(milestone_desc, '\s+')) AS word FROM milestones WHERE milestone_desc IS NOT NULL
) WHERE word <> '' GROUP BY word
