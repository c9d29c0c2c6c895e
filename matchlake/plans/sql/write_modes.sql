SELECT write_mode, target_state, refused,
       keeps_old * (SELECT count(*) FROM bronze_matches WHERE fetched_at < '2024-04-01') AS old_rows,
       takes_new * (SELECT count(*) FROM bronze_matches WHERE fetched_at >= '2024-04-01') AS new_rows
FROM (VALUES
    ('overwrite', 'missing', false, 0, 1), ('overwrite', 'present', false, 0, 1),
    ('append', 'missing', false, 0, 1), ('append', 'present', false, 1, 1),
    ('error', 'missing', false, 0, 1), ('error', 'present', true, 1, 0),
    ('ignore', 'missing', false, 0, 1), ('ignore', 'present', false, 1, 0)
) AS cases (write_mode, target_state, refused, keeps_old, takes_new)
