"""Generate a small test dataset with the dirty values and key skew the sources may contain.

All values, including the corrupted ones, are synthetic.
"""

import csv
import json
import random

from filmloom.functions.scores import SCORES
from filmloom.plans.wiki import ALTERNATE_TITLE_KEYS, LIST_KEYS, SYNONYMS
from filmloom.schemas import METADATA_COLUMNS
from tests.support import (
    RATING_HEADER,
    make_metadata_entry,
    file_rows,
    make_wiki_record,
    metadata_csv,
    metadata_rows,
)

N_FILMS = 90
HOT_FILM_ID = 7
LARGE_ID = 999_999_999_999_999_995

MONEY = [
    "$21.5 million",
    "$1.25 Billion",
    "$ 3millon",
    "US$12,345,678 (worldwide)",
    "$10–12 million",
    "$8.2 million",
    "$10 million–$12 million",
    "$5 million (2001–2002)",
    "$5 million (co-financed)",
    "$6 [1] million",
    "$1,200 million",
    "$1,200,000 million",
    "$1.234",
    "$1.234.567",
    "$1.234,567",
    "$500",
    "£3 million",
    "$7. million",
    "$4\xa0million",
    "$\u20031,000",
    "$1-2\n$3—4 million",
    "$1\r-2 million",
    "$٣ million",
    "$0 million",
    "$9-",
    "$99999999999999999999999 billion",
    "",
]
DATES = [
    "July 14, 1995",
    "July\xa014,\xa01997",
    "1995-07-14",
    "1999/07/14",
    "1995😀07😀14",
    "1995\n07\n14",
    "1995\r07\r14",
    "14 July 2005",
    "july 14, 1995",
    "July 4, 1995",
    "1995-07-04",
    "February 30, 1995",
    "February 29, 2000",
    "0000",
    "May 0000",
    "1995-00-14",
    "1995-13-14",
    "1582-10-10",
    "0001",
    "9999-12-31",
    "19950714",
    "1995007014",
    "1996",
    "TBA",
    "",
]
DURATIONS = [
    "102 minutes",
    "102 minutes\n",
    "102 minutes\r",
    "1 hour 42 minutes",
    "1 hr 42",
    "2h",
    "90–100 minutes",
    "minutes",
    "1 hour, 42 minutes",
    "1.5 hours",
    "90 Minutes",
    "unknown",
    "0 m",
    "95\xa0min",
    "99999999999999999999999 m",
    "",
]
TITLES = [
    "Harbour Lights",
    "Harbor Lights (film)",
    "harbour-light",
    "Harbour Nights II",
    "Ébène Noire",
    "Ebene Noire",
    "E\u0301be\u0300ne Noire",
    "𠁫𠂼𠁽𠂣𠃱𠂭",
    "𠁫𠂼𠁽𠂭𠃱",
    "Up",
    "NA",
    "null",
    " ",
    " Padded ",
    '"Quoted", she wrote',
    "back\\slash\\",
    "",
]
PEOPLE = [
    "Ana Vell",
    "Ana Vell[1]",
    " Ana Vell ",
    "ana vell",
    "Bo Ré",
    "Bo Re\u0301",
    "[2]",
    "\tTab",
    "",
    *(f"Person {n}" for n in range(40)),
]
EDGE_CASE_KEYS = [
    "imdb_id",
    "alt_titles",
    "record_no",
    "record",
    "Box Office",
    "budget",
    "a.b",
    "`",
    "Running time ",
    "題",
    "",
]
EDGE_CASE_LINKS = [None, "/tt123/", "/tt00000129/", "TT0000001", ["tt0000002"]]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    1,
    4_102_444_799,
    4_102_444_800,
    1_500_000_000_000,
    -(2**63),
    -62_135_596_800,
]
EDGE_CASE_VALUES = [
    None,
    [],
    7,
    1.5,
    True,
    {"a": ["b"]},
    [1, None, "x", ["y"]],
    '["a"]',
    "null",
    "",
]
LIST_TEXTS = [
    "[{'id': 1, 'name': 'Drama'}]",
    "[{'id': 2, 'name': 'Comedy'}, {'id': 1, 'name': 'Drama'}, {'id': 2, 'name': 'Comedy'}]",
    """[{'name': ''}, {'name': "Ma's Films"}, {'name': ' drama '}, {'name': 'say "hi"'}]""",
    "[{'Name': 'Drama'}]",
    "[]",
    "",
    None,
]
REVENUES = ["0", "0.0", "-0.0", "21500000", "8.2e6", ".5", "1e30", "-3.", "", None]
METADATA_DATES = [
    "1995-07-14",
    " 1996-01-01",
    "1964-12-31",
    "1965-01-01",
    "0001-01-01",
    "1582-10-10",
    None,
]
BAD_NUMBERS = [
    " ",
    "1d",
    "0x10",
    "1,000",
    "NaN",
    "Infinity",
    "1e999",
    "1.5",
    "\t5",
    "5\n",
    "٣",
    "1234567890123456789",
    "-",
    "",
]
BAD_DATES = [
    " ",
    "1995-7-4",
    "1995",
    "0000-01-01",
    "1987-02-30",
    "1995-07-14T00",
    "+1995-07-14",
]
OVERVIEWS = [
    'Two\nlines, "quoted"',
    "CRLF\r\n\r\nin it",
    "CR\r",
    "#hash",
    '"',
    ",",
    'x""y',
    "\\",
    '\x00"\x00',
    "",
    None,
]


def _random_film_number(rng):
    return HOT_FILM_ID if rng.random() < 1 / 3 else rng.randrange(1, N_FILMS)


def _random_value(rng, texts):
    lists = [rng.sample(texts, 2), rng.sample(texts, 4)]
    return rng.choice([*rng.sample(texts, 4), *lists, rng.choice(EDGE_CASE_VALUES)])


def _random_wiki_record(rng):
    record = make_wiki_record(
        _random_film_number(rng), {"title": rng.choice([*TITLES, None, ["A"]])}
    )
    values_by_key = {
        "Box office": MONEY,
        "Budget": MONEY,
        "Release date": DATES,
        "Running time": DURATIONS,
    }
    for key, texts in (
        values_by_key | dict.fromkeys(LIST_KEYS.values(), PEOPLE)
    ).items():
        for alias, probability in [
            (key, 0.8),
            *((synonym, 0.15) for synonym in SYNONYMS.get(key, ())),
        ]:
            if rng.random() < probability:
                record[alias] = _random_value(rng, texts)
    for key in (
        *ALTERNATE_TITLE_KEYS,
        *EDGE_CASE_KEYS,
        *EDGE_CASE_KEYS[:5] * 8,
        "No. of episodes",
    ):
        if rng.random() < 0.02:
            record[key] = _random_value(rng, TITLES)
    if rng.random() < 0.2:
        record["imdb_link"] = rng.choice(EDGE_CASE_LINKS)
    if rng.random() < 0.2:
        record["url"] = rng.choice(
            ["", None, 5, make_wiki_record(rng.randrange(N_FILMS))["url"]]
        )
    if rng.random() < 0.1:
        del record[rng.choice(["Directed by", "imdb_link", "title"])]
    return record


def _json_text(rng, value):
    return json.dumps(
        value, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def _random_metadata_entry(rng):
    film_number = _random_film_number(rng)
    entry = make_metadata_entry(
        film_number,
        title=rng.choice([*TITLES, None]),
        overview=rng.choice(OVERVIEWS),
        budget=rng.choice(["0", "-0", " 8200000 ", "+12000000", "-5"]),
        revenue=rng.choice(REVENUES),
        runtime=rng.choice(["0", "102.0", "95", None]),
        popularity=rng.choice(["2e-06", "1.5", "-0.0", "0", None]),
        vote_count=rng.choice(["3", "0", "-4", None]),
        video=rng.choice(["True", "False", "true", "", None]),
        release_date=rng.choice(METADATA_DATES),
        **{name: rng.choice(LIST_TEXTS) for name in ("genres", "production_companies")},
    )
    dirty_values = {
        "adult": ["True", "false", "False ", "", None, "prose, shifted"],
        "id": [
            None,
            "",
            str(LARGE_ID),
            "-5",
            *(str(rng.randrange(N_FILMS)) for _ in range(4)),
        ],
        "imdb_id": [None, "", "0", "tt0000001\n", " tt0000002"],
        "release_date": BAD_DATES,
        rng.choice(
            ["id", "budget", "vote_count", "revenue", "vote_average"]
        ): BAD_NUMBERS,
    }
    return entry | {
        name: rng.choice(values)
        for name, values in dirty_values.items()
        if rng.random() < 0.1
    }


def _random_rating(rng):
    valid_row = (
        1 if rng.random() < 1 / 3 else rng.randrange(2, 120),
        _random_film_number(rng),
        rng.choice(SCORES),
        rng.choice([1_400_000_000, 1_431_000_000, 1_500_000_000])
        + rng.randrange(40) * 900
        + rng.randrange(2),
    )
    edge_cases = (
        [None, -3, 2**63 - 1],
        [None, -5, LARGE_ID, 5_000],
        [
            None,
            float("nan"),
            float("inf"),
            -float("inf"),
            -0.0,
            0.0,
            3.7,
            -1.0,
            1e-7,
            9.0,
        ],
        [None, *EDGE_CASE_TIMESTAMPS],
    )
    return tuple(
        rng.choice(cases) if rng.random() < 0.05 else v
        for v, cases in zip(valid_row, edge_cases)
    )


def _wiki_files(rng):
    files = [
        _json_text(rng, [_random_wiki_record(rng) for _ in range(15)]) for _ in range(5)
    ]
    mixed_types = json.dumps(
        [1, {}, None, "x", [make_wiki_record(3)], make_wiki_record(4)]
    )
    malformed = ["", files[0][:-9], files[1] + "]", "[{}] x", "{}", "[{'a': 1}]"]
    return [*files, mixed_types, " [ ]\n", *malformed]


def _metadata_files(rng):
    def random_entries():
        return [_random_metadata_entry(rng) for _ in range(15)]

    shuffled_columns = [*rng.sample(METADATA_COLUMNS, len(METADATA_COLUMNS)), "notes"]
    base_csv = metadata_csv(random_entries())
    return [
        base_csv,
        metadata_csv(random_entries(), shuffled_columns, "\r\n").rstrip(),
        metadata_csv(random_entries(), quoting=csv.QUOTE_ALL),
        metadata_csv([]).strip()
        + ",title\n"
        + "False,,1"
        + "," * 15
        + "First,,,,Second",
        base_csv
        + "\n\r\nFalse,NA,5,n/a,81,tt0000081\n \n"
        + "," * 21
        + "\n"
        + "," * 20
        + '\n""\n',
        metadata_csv([]),
        metadata_csv([make_metadata_entry(2, vote_count="7")]).rstrip() + "\r",
        base_csv + '"unclosed',
        base_csv.replace("budget", "BUDGET", 1),
        "",
    ]


def _rating_files(rng):
    def random_csv(line_ending):
        rows = (
            ",".join("" if v is None else str(v) for v in _random_rating(rng))
            for _ in range(80)
        )
        return line_ending.join([RATING_HEADER, *rows])

    dirty_csv = (
        f"{RATING_HEADER}| 1 , +2 , 3.5e0 , -4 |NA,N/A,NaN,null|1,2,nan,3|,,,|| |1,2,3|1,2,3,4,|"
        f'1,2,four,4|1, NA,3,4|1,2,1e999,4|1.0,2,3,4|1,2,3d,4|"1",2,3,4|1, ,3,4|{RATING_HEADER}|'
    ).replace("|", "\n")
    unterminated_csv = f"{RATING_HEADER}\r\n1,2,3,4\r\n5,6,4,7\r"
    rejected = [
        "",
        "\n" + random_csv("\n"),
        "\ufeff" + random_csv("\n"),
        "user,movie,rating,time\n1,2,3,4",
    ]
    return [
        random_csv("\n"),
        random_csv("\r\n") + "\r\n",
        dirty_csv,
        RATING_HEADER,
        unterminated_csv,
        *rejected,
    ]


def _with_redeliveries(texts):
    files = file_rows(texts)
    return [
        *files,
        (50, *files[0][1:]),
        (51, files[0][1], texts[1]),
        (52, files[-1][1], texts[0]),
    ]


def generate_tables(seed=0):
    rng = random.Random(seed)
    valid = json.dumps(make_wiki_record(1))
    malformed = [
        valid[:-1],
        valid + " x",
        valid + valid,
        f"[{valid}]",
        valid + ",1",
        "null",
        "",
        "{}",
    ]
    texts = [
        *malformed[:3],
        *(_json_text(rng, _random_wiki_record(rng)) for _ in range(260)),
        *malformed[3:],
    ]
    texts.insert(
        0, "\ufeff" + json.dumps(make_wiki_record(2, {"Starring": "Only After A Mark"}))
    )
    records = [(3 * index - 10, text) for index, text in enumerate(texts)]
    entries = [_random_metadata_entry(rng) for _ in range(300)]
    rows = metadata_rows(entries + entries[:20])
    ratings = [_random_rating(rng) for _ in range(3_000)]
    return {
        "wiki_records": rng.sample(records, len(records)),
        "film_metadata": rng.sample(rows, len(rows)),
        "ratings": [*ratings, *ratings[:100], (None, None, None, None)],
        "wiki_files": _with_redeliveries(_wiki_files(rng)),
        "metadata_files": _with_redeliveries(_metadata_files(rng)),
        "rating_files": _with_redeliveries(_rating_files(rng)),
    }
