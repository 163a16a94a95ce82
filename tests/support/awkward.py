"""Generate a small synthetic dataset for every table, consisting mostly of edge cases.

Values are sampled from short lists, so nulls, duplicates and key collisions occur in many
combinations. Some notes, markup and file bodies are intentionally malformed.
"""

from datetime import UTC, datetime, timedelta
from html import escape
from random import Random
from urllib.parse import quote

from tests.support.builders import (
    arrow_schema,
    build_spss_file,
    make_variable,
    build_zip_file,
)

NAN, INFINITY = float("nan"), float("inf")

COUNTRY_NAMES_BY_CODE = {
    "TAVIA": "Tavia",
    "TAVIB": "Távia",
    "NEWTA": "New Tavia",
    "BOLOS": "Bolo (Free State of)",
    "ILEDO": "Île d'Or",
    "KORIN": "Korin",
    "MERUA": "Meru",
    "OXXXX": "Ox",
}
UNMAPPED_COUNTRY_NAMES = [
    *(
        "Tavia (North)",
        "Bolo (Free State of) (East)",
        "Korin, Realm of (Coast)",
        "Tavia ()",
    ),
    *(
        "tavia",
        "Tavai",
        "Korin ",
        "Nowhere",
        "Lost (Hills)",
        "X",
        'Quo"ted, 100%+',
        None,
    ),
]
PERIODS = [
    *(
        "2014",
        "2015",
        "2016",
        "2019",
        "2014-2015",
        "2016-2017",
        "2017-2019",
        "2019-2020",
    ),
    *("1998-1999", "1999-2000", "2016-2014", "2014 ", "2014\n", "to be set", None),
]
CITED_PERIODS = [
    *(
        "2014",
        "2015",
        "2016-17",
        "2016-2017",
        "2019-20",
        "1998-99",
        "1999-00",
        "2014-14",
    ),
    *(
        "2014–15",
        "2014/15",
        "2014 - 15",
        "2014-123",
        "20145",
        "1995-1996",
        "٢٠١٤",
        "2021",
    ),
]
NOTE_TEMPLATES = [
    *["{} HELS {}."] * 6,
    *(
        "{} HELS {}",
        "{}  HELS {}.",
        "{}    HELS {}.",
        " {} HELS  {};",
        "{}\tHELS {}. 25 cases",
    ),
    *(
        "{} hels {}.",
        "{} Census {}.",
        "{} HELS {}. 25 cases",
        "{}\u00a0HELS {}. 7 x",
        "",
        " ",
    ),
    '{} HELS {}.\r\nSee "annex", C:\\tables\\ \t',
    "From\n{} HELS {}.",
]
ENTRY_TEMPLATES = [
    *['<div><a href="{0}"><img src="z.png"></a> <span>Available</span></div>'] * 4,
    '<DIV><A CLASS=get HREF="{0}">get</A><BR><SPAN><b>Avail</b>able now</SPAN></DIV>',
    '<p><a href="{0}">1</a><a title="a > b" href="{0}?v=2&amp;x">2</a><span>Available</span></p>',
    '<p><a href="{0}">get</a><span>Available</span><a href="/help">?</a><span>Available</span></p>',
    '<div><a class="locked">no</a><span>Available</span><a href="{0}">after</a></div>',
    '<div><a href="{0}">get</a><span>Not available</span><b>Available</b></div>',
    '<div><p><a href="{0}">nested</a></p><span>Available</span></div>',
    '<!-- <a href="{0}">old</a><span>Available</span> -->',
    "<script>var row = '<a href=\"{0}\">x</a><span>Available</span>';</script>",
]
MODULE_TABLES = {"hl": "roster", "wm": "women", "mn": "men"}
SURVEY_FILES = {
    "TAVIA_HELS5_2014-2015": "hl hl wm wm mn",
    "TAVIA_HELS4_2010": "hl wm mn",
    "TAVIA_HELS3_2010": "hl wm mn",
    "TAVIA_HELS6_2019": "hl wm mn",
    "KORIN_HELS5_2015": "hl wm",
    "KORIN_HELS5_2016": "wm mn",
    "MERUA_HELS5_2014": "hl",
    "MERUA_HELS6_2019": "wm wm",
    "MERUA_HELS2_2000": "hl wm",
    "MERUA_HELS7_2023": "hl wm",
    "Île: 50%=[x]_HELS5_HELS3_2014?": "hl wm",
    "pilot": "hl wm",
}
LABEL_SETS = [
    {},
    {1: "Yes", 2: "No", 9: "No answer"},
    {1: "Yes", 2: "No ", 3: 'Faculté, "haute"', 8: "Missing"},
    {2: "Yes", 3: "No", 9: "NO"},
]


def generate_edge_case_tables(seed=1):
    """Return generated rows for every table, keyed by table name."""
    rng = Random(seed)
    catalogue = _generate_catalogue(rng)
    links = sorted({_build_download_url(row) for row in catalogue})
    archives = _generate_archives(rng)
    return {
        "country_codes": [
            {"country_id": k, "country_name_en": v}
            for k, v in COUNTRY_NAMES_BY_CODE.items()
        ],
        "country_aliases": _build_aliases(),
        "survey_catalogue": catalogue,
        "saved_pages": _generate_pages(rng, links),
        "observations": _generate_observations(rng),
        **_generate_download_tables(rng, catalogue, links, archives),
        "survey_files": _generate_survey_files(rng, archives),
        **_generate_module_tables(rng),
    }


def _random_timestamp(rng):
    offset = timedelta(days=rng.choice([0, 1, 2, 45]), hours=rng.choice([0, 12, 23]))
    return datetime(2024, 3, 30, microsecond=rng.choice([0, 0, 7]), tzinfo=UTC) + offset


def _build_aliases():
    aliases_by_origin = {
        "catalogue": {
            **{
                "Korin, Realm of": "Korin",
                "Old Korin": "Korin, Realm of",
                "Meru": "Meru Union",
            },
            **{"Ping": "Pong", "Pong": "Ping", "Into": "Ping", "Self": "Self"},
            **{f"Step {n}": f"Step {n + 1}" for n in range(18)},
            "Step 18": "Tavia",
        },
        "notes": {"Tavland": "Tavia", "Bolo": "Bolo (Free State of)", "Pong": "Korin"},
    }
    return [
        {"origin": origin, "raw_name": raw_name, "canonical": canonical}
        for origin, aliases in aliases_by_origin.items()
        for raw_name, canonical in aliases.items()
    ]


def _generate_catalogue(rng):
    names = [
        *COUNTRY_NAMES_BY_CODE.values(),
        *COUNTRY_NAMES_BY_CODE.values(),
        "Korin, Realm of",
        "Old Korin",
        *UNMAPPED_COUNTRY_NAMES,
    ]
    rows = [
        {
            "round": rng.choice(
                ["HELS2", "HELS4", "HELS5", "HELS5", "HELS6", "hels5", None]
            ),
            "region": rng.choice(["Delta", "Plains, East", None]),
            "country": rng.choice(names),
            "year": rng.choice(PERIODS),
            "status": rng.choice(["Finished", " #late ", None]),
            "reports": rng.choice(['Brief,"First look"', "C:\\notes\\", None]),
            "datasets": rng.choice(
                ["Available"] * 6 + ["available", "Restricted", None]
            ),
        }
        for _ in range(220)
    ]
    null_row = dict.fromkeys(rows[0])
    null_country_rows = [
        null_row | {"datasets": "Available", "year": year} for year in (None, "2014")
    ]
    return [*rows, *rows[:15], null_row, *null_country_rows]


def _build_download_url(row):
    segments = [row["round"], "Delta", row["country"], row["year"], "Datasets"]
    return (
        "https://depot.example/"
        + "/".join(quote(s) for s in segments if s)
        + "/a+b 100%.zip"
    )


def _generate_pages(rng, links):
    links = [
        *links,
        "https://depot.example/HELS5/R/Bad%C3%28%ED%A0%80/2014/x_HELS4.zip",
        "",
    ]
    paths = [f"set {n % 3}/page [{n}].html" for n in range(12)] + ["_old/.page:1%20é"]
    pages = {
        path: "".join(
            rng.choice(ENTRY_TEMPLATES).format(escape(link)) for link in sampled_links
        )
        for path, sampled_links in ((path, rng.choices(links, k=30)) for path in paths)
    }
    pages |= {"empty.html": "", "set 0/files/site.css": "span { color: red }"}
    return [
        {"page_path": p, "saved_at": _random_timestamp(rng), "html": html}
        for p, html in pages.items()
    ]


def _generate_observations(rng):
    names = [
        *COUNTRY_NAMES_BY_CODE.values(),
        "Tavland",
        "Bolo",
        "TAVIA",
        "Korim",
        "Ta\u0301via",
        "O_9",
    ]
    rows = [
        {
            "obs_id": n,
            "indicator_code": rng.choice(["READ", "ATTEND", "", None]),
            "obs_value": rng.choice([0.1 + 0.2, -1e-300, 52.0, NAN, INFINITY, None]),
            "note": rng.choice(NOTE_TEMPLATES).format(
                rng.choice(names), rng.choice(CITED_PERIODS)
            ),
            "published_at": _random_timestamp(rng) if n % 9 else None,
            "loaded_at": _random_timestamp(rng),
        }
        for n in range(160)
    ]
    rows += [rows[0] | {"obs_id": -1, "note": None}, *rng.choices(rows, k=40)]
    rng.shuffle(rows)
    return rows


def _variables(rng, module):
    """Generate variable metadata for most of a module's columns, randomly upper- or lowercased."""
    names = arrow_schema(MODULE_TABLES[module]).names[3:]
    variables = []
    for name in names:
        is_answer = (
            name not in ("hh1", "hh2", "hl1", "hl7", "ln") and "weight" not in name
        )
        if name in names[:3] or rng.random() < (
            0.6 if name in ("hh3", "hh9", "hh10") else 0.95
        ):
            labels = rng.choice(LABEL_SETS) if is_answer else {}
            missing_codes = rng.choice([[], [9], [8, 9], [9, 16]]) if is_answer else []
            label = rng.choice([f"Question on {name}, ¿sí? ", None])
            variables.append(
                make_variable(
                    rng.choice([name, name.upper()]), label, labels, missing_codes
                )
            )
    return variables


def _random_value(rng, name):
    if name in ("hh1", "hh2", "hl1", "hl7", "ln"):
        return rng.choice([1, 1, 1, 2, 2, 2, 5, 5, None])
    if "weight" in name:
        return rng.choice(
            [0.1 + 0.2, 1.5, 1.5, 2.25, 3e7, 0.7, 0.0, -1.0, NAN, INFINITY, None]
        )
    if name in ("hl6", "wb2", "mwb2"):
        return rng.choice([6, 15, 16, 17, 24, 24.5, 25, 34, 35, 49, 50, 98, None])
    if name in ("hl4", "hh6", "wm7", "wm17") and rng.random() < 0.6:
        return {"hl4": 2, "hh6": rng.choice([1, 2])}.get(name, 1)
    return rng.choice(
        [1] * 6 + [2] * 8 + [3] * 3 + [7, 8, 9, 2.25, 12345678, NAN, None]
    )


def _generate_module_tables(rng):
    tables = {name: [] for name in (*MODULE_TABLES.values(), "module_variables")}
    files = [
        (survey, module)
        for survey, modules in SURVEY_FILES.items()
        for module in modules.split()
    ]
    for file_id, (survey, module) in enumerate(files):
        file_metadata = {
            "file_id": file_id,
            "survey": survey,
            "module": module,
            "file_name": f"{module}.sav",
        }
        tables["module_variables"] += [
            file_metadata | v for v in _variables(rng, module)
        ]
        records, names = (
            tables[MODULE_TABLES[module]],
            arrow_schema(MODULE_TABLES[module]).names,
        )
        for n in range(45):
            values = {name: _random_value(rng, name) for name in names[3:]}
            record_file_id = file_id if n else -1
            records.append(
                values
                | {
                    "record_id": -len(records),
                    "file_id": record_file_id,
                    "survey": survey,
                }
            )
    # Skew the roster towards one join key, enough to trigger the merge's skew handling.
    roster = tables["roster"]
    hot_key = {
        "survey": "TAVIA_HELS5_2014-2015",
        "file_id": 0,
        "hh1": 1,
        "hh2": 1,
        "hl1": None,
    }
    roster += [
        row | hot_key | {"record_id": n + 1} for n, row in enumerate(roster[:210])
    ]
    return tables


def _generate_module_file(rng, module):
    variables = _variables(rng, module)
    if module == "hl" and rng.random() < 0.5:
        variables += [make_variable("LN"), make_variable("ED8", "Class", {1: "First"})]
    cases = [
        [_random_value(rng, v["var"].lower()) for v in variables] for _ in range(9)
    ]
    return build_spss_file(variables, cases, compressed=rng.random() < 0.7)


def _generate_archives(rng):
    hl, wm, mn = (_generate_module_file(rng, module) for module in MODULE_TABLES)
    valid_zip = build_zip_file(
        ("d/", b""),
        ("d/hl.sav", hl),
        ("d/e/WM.SAV", wm),
        ("mn.sav", mn),
        ("a.txt", b"hi"),
    )
    doc_names = [
        "a.doc",
        "a.DOC",
        "fieldtxt",
        "a.TXT",
        "a.docx",
        "Présentation.pdf",
        "_x",
        ".y",
    ]
    unsafe_paths = [
        "../../../../escape.txt",
        "/absolute.txt",
        "up/..",
        "w\\..\\..\\x",
        "n" * 300 + "wm.sav",
    ]
    return [
        *[valid_zip] * 3,
        build_zip_file(
            ("x/hl.sav", hl), ("y/hl.sav", hl[:-30]), ("wm.sav", mn), ("wm.sav", wm)
        ),
        build_zip_file(("hl.sav", hl), *((path, wm) for path in unsafe_paths)),
        build_zip_file(
            *((name, name.encode()) for name in doc_names),
            ("inner.zip", valid_zip),
            ("wm.sav", b""),
        ),
        build_zip_file(
            ("hl.sav", build_spss_file(["HH1"], [])),
            ("wm.sav", build_spss_file(["HH1"], [])),
        ),
        build_zip_file(),
        valid_zip[:-40],
        valid_zip.replace(b"$FL2", b"$FLX", 1),
        b"<html>Please sign in</html>",
        b"",
    ]


def _generate_download_tables(rng, catalogue, links, archives):
    responses = {
        link: (200, None, rng.choice([*archives, None])) for link in links[::2]
    }
    responses |= {
        f"https://z.example/{n}": (200, None, body) for n, body in enumerate(archives)
    }
    direct_urls = [url for url in responses if "z.example" in url]
    responses |= {f"hop/{n}": (302, f"hop/{n - 1}", None) for n in range(1, 33)}
    responses |= {
        "hop/0": (200, "ignored", archives[0]),
        "gone": (404, None, b"Not found"),
    }
    responses |= {
        "ping": (301, "pong", None),
        "pong": (308, "ping", None),
        "self": (303, "self", None),
    }
    responses |= {
        "dead": (307, "void", None),
        "blank": (302, None, None),
        "cached": (304, "hop/0", None),
    }
    edge_case_urls = (
        "hop/1 hop/30 hop/31 hop/32 gone ping self dead blank cached void".split()
    )
    lines = [
        {"iso": f"S{n:04d}", "round": "HELS5", "year": "2014", "link": link}
        for n, link in enumerate([*direct_urls, *edge_case_urls, None])
    ]
    lines.append({"iso": "../..", "round": "HELS5", "year": "2014/15", "link": "hop/0"})
    iso_by_name = {name: code for code, name in COUNTRY_NAMES_BY_CODE.items()} | {
        "Korin, Realm of": "KORIN"
    }
    lines += [
        row
        | {
            "iso": iso_by_name.get(row["country"]),
            "link": rng.choice([_build_download_url(row)] * 3 + [None, "gone"]),
        }
        for row in catalogue[:60] + catalogue[:10]
    ]
    rng.shuffle(lines)
    fields = ("http_status", "redirect_to", "body")
    return {
        "download_list": [
            line | {"line_no": 900 - 3 * n} for n, line in enumerate(lines)
        ],
        "host_responses": [
            dict(zip(fields, response), url=url, modified_at=_random_timestamp(rng))
            for url, response in responses.items()
        ],
    }


def _generate_survey_files(rng, archives):
    prefixes = ["", "_", ".", "north ", "é[1]"]
    files = {
        f"{survey}/microdata/{prefix}{rng.choice([module + '.sav', module.upper() + '.SAV'])}": (
            _generate_module_file(rng, module)
        )
        for survey, modules in SURVEY_FILES.items()
        for prefix, module in zip(prefixes, modules.split())
    }
    valid_sav = _generate_module_file(rng, "wm")
    files |= {
        "MERUA_HELS5_2014/microdata/cut_wm.sav": valid_sav[:-40],
        "OXXXX_HELS5_2014/microdata/hl.sav": b"",
        "OXXXX_HELS5_2014/microdata/wm.sav": build_spss_file(["HH1", "LN"], [[1, 1.5]]),
        "OXXXX_HELS5_2015/microdata/hl.sav": build_spss_file(
            ["HH1", "LN", "ED3"], [[1, 1, 1]]
        ),
        "OXXXX_HELS5_2015/microdata/wm.sav": valid_sav,
        "OXXXX_HELS5_2016/microdata/hl.sav": build_spss_file(["HH1", "ED4A"], []),
        "OXXXX_HELS5_2016/microdata/wm.sav": build_spss_file(["HH1", "WB4"], []),
        "KORIN_HELS5_2015/microdata/old/wm.sav": valid_sav,
        "KORIN_HELS5_2015/microdata/wm.sav.bak": valid_sav,
        "KORIN_HELS5_2015/Microdata/mn.sav": valid_sav,
        "S0000_HELS5_2014/documentation/a.txt": b"hi",
        "S0000_HELS5_2014/microdata/mn.sav": b"edited",
        "S0000_HELS5_2014/S0000_HELS5_2014.zip": archives[3],
        "elsewhere/S0020_HELS5_2014.zip": b"",
        "S0021_HELS5_2014.ZIP": archives[0],
        **{f"S{n:04d}_HELS5_2014.zip": archives[n] for n in (0, 3, 5, 7, 8, 9, 11)},
    }
    tree = {f"data_downloaded/{path}": body for path, body in files.items()}
    tree["microdata/hl.sav"] = valid_sav
    return [
        {"file_path": p, "modified_at": _random_timestamp(rng), "body": b}
        for p, b in tree.items()
    ]
