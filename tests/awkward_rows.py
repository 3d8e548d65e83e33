"""Synthetic, deliberately malformed rows to append to the sample tables.

Each field is sampled from a short list of edge-case values so that collisions are frequent.
"""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import HOME, timestamp_at_day

_FIRST_ID = 10**12
_LONG_TITLE = "Soil-carbon dynamics under maize in six long field trials"

_TITLES = [
    *(
        None,
        "",
        " ",
        "-",
        "Editorial",
        "editor_ial",
        "Newsletter readership",
        "Response to Ng",
    ),
    *(
        "Letter to the Editor: a letter",
        "Titelbild: Zeolithe",
        'He said "no", twice\\\r\nagain ',
    ),
    *("ΟΔΟΣ ΚΑΙ ΛΟΓΟΣ", "οδος και λογος", "İstanbul 𝒜 study", "10.5555/a1"),
    *(_LONG_TITLE, _LONG_TITLE.upper(), _LONG_TITLE + " revisited"),
    *(
        _LONG_TITLE.replace("-", dash)
        for dash in ("_", " ", "\N{HYPHEN}", "\N{EN DASH}")
    ),
    *(f"A census of prairie soils and their fungi, part {n}" for n in range(25)),
]
_DOIS = [
    *(
        None,
        None,
        "",
        "pending",
        " 10.5555/A1 ",
        "https://doi.example/10.5555/a2",
        "10.55/short",
    ),
    "10.5555/a3\n",
    *(f"10.5555/{letter}{n}" for letter in "aA" for n in range(20)),
]
_PUBLISHERS = [
    None,
    "",
    "  ",
    "Smith/Jones & Co.",
    " smith/jones & co. ",
    "Straße Verlag",
    "007",
]
_JOURNALS = [None, "", " ", "Soil & Water", "SOIL AND WATER ", "Über Böden"]
_YEARS = [None, 0, 2018, 2019, 2021, 2022, 9999]
_ISSNS = [
    None,
    "",
    "0378-5955",
    "0378-5954",
    "2434-561X",
    "2434 561x",
    "0000-0019",
    "123",
]
_OPEN_ACCESS_VALUES = [None, "", "GOLD, Green", "All OA; Hybrid", "bronze", "Closed"]
_AUTHOR_NAMES = [None, "", " ; ;", "Ng, Ann; Ott, Bo; Ng, Ann", "Poe, Cy"]
_AUTHOR_AFFILIATIONS = [
    *(None, "", ");", "Ng, A; Ott, B", f"Ng, A ({HOME})", f"Ng, A ({HOME}); Ott, B"),
    *(f"Ng, A ({HOME} (TSU))", f"Ott, B (); Ng, A ({HOME})", f"Ng, A ({HOME.lower()})"),
    *(
        f"Ng, A\N{NO-BREAK SPACE}({HOME}; Oskmere Laboratory)",
        f"Ng, A\n({HOME}\nmore (text)",
    ),
    *(
        "Ng, A ( )",
        "Ng, A (Tarvena State Universíty; ; Xy); Poe, C (Oskmere Laboratory)",
    ),
    f"Ng, A(no space); Poe, C ({HOME}); Ott, B (Other University); Ott, B (OTHER UNIVERSITY)",
]
_TIMESTAMPS = [
    timestamp_at_day(0),
    timestamp_at_day(0),
    timestamp_at_day(100.999),
    timestamp_at_day(273),
    timestamp_at_day(273 - 1e-9),
    timestamp_at_day(300.5),
]
_EXPORT_COLUMN_VALUES = {"export_id": [0, 1, 2, 10**6], "exported_at": _TIMESTAMPS}
_SHARED_COLUMN_VALUES = {
    "doi": _DOIS,
    "publisher": _PUBLISHERS,
    "source_title": _JOURNALS,
    "open_access": _OPEN_ACCESS_VALUES,
}

_COLUMN_VALUES_BY_TABLE = {
    "wos_records": {
        **_EXPORT_COLUMN_VALUES,
        **_SHARED_COLUMN_VALUES,
        "article_title": _TITLES,
        "author_full_names": _AUTHOR_NAMES,
        "document_type": [
            None,
            "",
            "Book Review",
            "book review; X",
            "REVIEW",
            *["Article"] * 4,
        ],
        "addresses": [
            None,
            "",
            "]",
            "bare",
            "[A] tarvenna state univ [B] Tarvenna State Univ",
        ],
        "reprint_addresses": [
            *(
                None,
                "",
                "Univ Tarvenna",
                "Oskmere, TV (corresponding author), Elsewhere.",
            ),
            "Ng, A; ;ng, a (corresponding author), OSKMERE, TV.; Poe (corresponding author), Far.",
            "(corresponding author) (corresponding author), Tarvenna State Univ",
        ],
        "email_addresses": [
            *(None, "", "nobody; a@", "A@TARVENNA.EXAMPLE", "a@lab.osklab.example"),
            "a@b@Mail.example ; c@mail.example; d@tarvenna.example.org",
        ],
        "issn": _ISSNS,
        "eissn": _ISSNS,
        "publication_year": _YEARS,
        "wos_id": [None, "", "WOS:1", "WOS:1", "wos:1"],
    },
    "dim_records": {
        **_EXPORT_COLUMN_VALUES,
        **_SHARED_COLUMN_VALUES,
        "title": _TITLES + [f"Paper {n}" for n in range(40)],
        "authors": _AUTHOR_NAMES,
        "publication_type": [None, "Chapter", "research ARTICLE", *["Article"] * 4],
        "corresponding_authors": _AUTHOR_AFFILIATIONS,
        "authors_affiliations": _AUTHOR_AFFILIATIONS,
        "pub_year": _YEARS,
        "dimensions_url": [None, "", "url-1", "url-2"],
    },
    "paid_articles": {
        "publisher": _PUBLISHERS,
        "title": _TITLES + ["TBD"] * 30,
        "doi": _DOIS + ["10.7777/unlisted"] * 10,
        "amount": [None, *map(Decimal, ["0.00", "99999999.99", "1.10", "-1.10"])],
        "currency": [None, "usd", " USD"],
    },
    "ca_lookups": {
        "looked_up_at": _TIMESTAMPS,
        "doi": _DOIS,
        "is_local": [None, True, False],
    },
    "title_reviews": {
        "reviewed_at": _TIMESTAMPS,
        "dim_record_id": range(_FIRST_ID, _FIRST_ID + 200),
        "is_article": [None, True, *[False] * 6],
    },
    "pair_reviews": {
        "reviewed_at": _TIMESTAMPS,
        "wos_record_id": range(_FIRST_ID, _FIRST_ID + 20),
        "dim_record_id": range(_FIRST_ID, _FIRST_ID + 20),
        "same_paper": [None, True, False],
    },
}

# Hierarchy edge cases: a cycle with a child node, a self-referencing node and a missing parent.
_INSTITUTIONS = [
    (9001, "Xyz", 9002),
    (9002, "Other Universities", 9001),
    (9003, "Oskmere Laboratory", 9002),
    (9004, "", 9004),
    (9005, "Orphan", -5),
]
_RULES = [
    (9001, 9001, "email", "@m"),
    (9002, 9003, "affiliation", "University"),
    (9003, 9003, "affiliation", "Lab"),
    (9004, 9004, "reprint", ""),
    (9005, 9005, "telephone", "Tarvenna"),
    (9006, -7, "reprint", "far."),
]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample tables to ``output_dir``, appending edge-case rows to each."""
    rng = random.Random(7)
    for name in [*_COLUMN_VALUES_BY_TABLE, "institutions", "institution_rules"]:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        if name in _COLUMN_VALUES_BY_TABLE:
            extra_rows = [
                {table.schema.names[0]: _FIRST_ID + n if n % 5 else -n - 1}
                | {
                    column: rng.choice(values)
                    for column, values in _COLUMN_VALUES_BY_TABLE[name].items()
                }
                for n in range(160)
            ]
        else:
            static_rows = _INSTITUTIONS if name == "institutions" else _RULES
            extra_rows = [dict(zip(table.schema.names, row)) for row in static_rows]
        if name in ("paid_articles", "ca_lookups"):
            extra_rows += extra_rows[::3]
        combined_table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(combined_table, output_dir / f"{name}.parquet")
