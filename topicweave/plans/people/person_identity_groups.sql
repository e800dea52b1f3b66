WITH RECURSIVE named AS (
    SELECT DISTINCT id, name_person FROM persons WHERE id IS NOT NULL
), links AS (
    SELECT DISTINCT a.id, b.id AS neighbour FROM named a JOIN named b USING (name_person)
), reached AS (
    SELECT id, id AS origin FROM named
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (id) WHERE origin < neighbour
), members AS (
    SELECT id, min(origin) AS group_root FROM reached GROUP BY id
), sizes AS (
    SELECT group_root, count(DISTINCT id) AS n_ids, count(DISTINCT name_person) AS n_names
    FROM members JOIN named USING (id)
    GROUP BY group_root
)
SELECT id, group_root, n_ids, n_names
FROM members JOIN sizes USING (group_root)
