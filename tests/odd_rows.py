"""Edge-case rows for every source table. All are synthetic, including the corrupted text."""

EDGE_CASE_ROWS_SQL = r"""
INSERT INTO web_events VALUES
    (0, 0, '', '1969-12-31 23:59:59.999999', '', '2022-12-01'),
    (-7, -7, ' ', '2022-03-13 02:30:00', NULL, '2022-12-01'),
    (-7, 0, '😀.example', '2022-12-30 00:00:00', '/', '2022-12-30'),
    (9, 0, '～.example', '2022-12-31 23:59:59.999999', '/', '2023-01-01'),
    (10, -7, '～.example', '2023-01-25 00:00:00', '/', '2023-01-24 23:59:59'),
    (99999999999999999999, 99999999999999999999, NULL, '2023-01-31', NULL, '2023-02-02'),
    (99999999999999999999, 99999999999999999999, NULL, '2023-01-31', NULL, '2023-01-31'),
    (11, NULL, 'future.example', '2024-02-29 10:00:00', '/', '2022-11-15'),
    (NULL, NULL, NULL, '2024-03-05 10:00:00', NULL, '2022-11-15'),
    (12, 0, NULL, NULL, NULL, '2022-11-15');

INSERT INTO devices VALUES
    (0, '😀'), (0, '～'), (0, '～'), (-7, ''), (-7, NULL), (NULL, 'Chrome'), (NULL, NULL),
    (99999999999999999999, 'Chrome');

INSERT INTO actor_films VALUES
    ('Early', 'odd-1', 'Too early', 1969, 100, 9, 'f1'),
    ('Late', 'odd-1', 'Too late', 2023, 100, 9, 'f2'),
    (NULL, 'odd-1', NULL, 2022, NULL, NULL, 'f3'),
    (NULL, 'odd-2', NULL, -2147483648, 3, 9, 'f1'),
    (NULL, 'odd-2', NULL, NULL, NULL, NULL, 'f2'),
    ('😀', '', 'Emoji', 1970, 49, 8.5, '😀'),
    ('～', '', 'Tilde', 1970, 50, 7.5, '～'),
    (NULL, '', 'Nameless', 2021, 50, 6, '');

INSERT INTO player_seasons (player_name, college, season, pts) VALUES
    ('', 'First', 1977, 0), ('', NULL, 1999, 24), ('odd', '', 1990, NULL), ('odd', NULL, 2001, 21),
    ('Odd', 'Later', 2003, 30), ('odd ', 'One', 2000, 20), ('odd ', 'Two', 2003, NULL);

INSERT INTO games VALUES
    (-1, '2020-01-01', 2019, NULL), (-1, '2020-01-01', NULL, -1), (-1, NULL, 2018, -1),
    (-2, '2020-01-01', NULL, -1), (-3, NULL, NULL, NULL), (-4, NULL, 2019, -1);

INSERT INTO teams VALUES (-1, NULL, NULL, NULL), (-1, NULL, NULL, NULL), (-1, 'X', '～', NULL);

INSERT INTO game_details (game_id, team_id, player_id, player_name, comment, "min", pts) VALUES
    (-1, -1, 1, 'Twice in a day', NULL, '1:00', 1), (-2, -1, 1, 'Twice in a day', NULL, '2', 2),
    (-1, -1, 2, '😀', 'DNP DND NWT', '12' || chr(10), 3), (-1, -1, 2, '～', 'dnp', '١٢', 4),
    (-1, -1, 2, NULL, NULL, NULL, NULL),
    (-2, -1, 3, NULL, 'xNWTx', '99999999999999999999:61', 2147483647),
    (-2, -1, 4, NULL, '', '12' || chr(10), 2147483647), (-2, -1, 5, '', NULL, '1:2:3', NULL),
    (-3, -1, 1, 'Undated', NULL, NULL, 5), (-4, -1, 1, 'Undated', NULL, NULL, 6);

INSERT INTO match_headers VALUES ('odd-1', NULL, NULL), ('odd-2', '', '😀'), ('odd-3', '', '～');

INSERT INTO match_details VALUES
    ('odd-1', '', NULL), ('odd-2', '', NULL), ('odd-3', '', NULL),
    ('odd-2', '😀', 2147483647), ('odd-3', '😀', 2147483647), ('odd-3', '～', 2147483647);

INSERT INTO medals VALUES ('odd', 'Odd Medal');

INSERT INTO medals_matches_players VALUES
    ('odd-2', '', 'odd', 2147483647), ('odd-3', '', 'odd', 2147483647), ('odd-1', '', 'odd', NULL),
    ('odd-3', 'absent', 'odd', 5);

INSERT INTO maps VALUES ('～', '😀'), ('～', '～'), ('～', NULL);
"""
