-- The wanted variables of each round.
SELECT round, unnest(string_split(
    'HH1 HH2 HH3 HL1 HL4 HL6 LN HH_WEIGHT HHWEIGHT WMWEIGHT '
    || 'ED4A ED4B ED5 ED6 ED6A ED6B ED8 ED8A ED8B WB6A WB6B WB12A WB12B ' || added, ' ')) AS name
FROM (VALUES
    (3, 'HH9 HH10 ED2 ED3 ED4 ED7 WM7 WM10 WM11 WM12 WM13 WM14'),
    (4, 'HH9 HH10 ED3 ED7 WM7 WB3 WB4 WB5 WB6 WB7 MWM7 MWB3 MWB5 MWB7'),
    (5, 'HH9 HH10 ED3 ED7 WM7 WB3 WB4 WB5 WB6 WB7 MWM7 MWB3 MWB4 MWB5 MWB6 MWB7 MNWEIGHT'),
    (6, 'HH46 HH47 ED4 ED9 ED10 ED15 ED16 WM17 WB2 WB5 WB6 WB7 WB8 WB9 WB10 WB11 WB12 WB13 WB14 '
        || 'MWM17 MWB2 MWB5 MWB6 MWB7 MWB8 MWB9 MWB10 MWB11 MWB12 MWB13 MWB14 MNWEIGHT')
) lists(round, added)
