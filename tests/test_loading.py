"""Tests that raw tables load from CSV exports and from a database without data loss. All exports are synthetic."""

import pytest
from matinee.sources.exports import load_exports, read_export, write_export
from matinee.sources.schemas import FILM, OPERATIONAL_TABLES, PAYMENT
from matinee.sources.tables import Sources
from tests.compare import rows
from tests.tables import make_edge_case_tables

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    ' "quoted", with comma ',
    "line\nbreak\n\n",
    "windows\r\nbreak\r",
    "\r",
    "back\\slash\\",
    '\\"',
    "\\N",
    "NULL",
    "# no comment",
    "a\n# nor this",
    "e\u0301 é モ\t",
    "\ufeffmark",
    "nul\x00inside",
    "long " * 50_000,
]


def collect_tables(sources: Sources) -> dict[str, list[tuple]]:
    return {table.name: rows(sources.table(table.name)) for table in OPERATIONAL_TABLES}


def test_exports_round_trip_and_loading_is_idempotent(
    spark, sources, tmp_path, warehouse
):
    dataset = make_edge_case_tables()
    dataset["film"] = [
        (film_id, text, text) for film_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    dataset["payment"] += [
        (None, None, "-9999999999.99", "2005-10-16 00:30:00.000001")
    ] * 2
    dataset["film_actor"] = []
    dataset["film_category"] += dataset["film_category"][:3]
    source_tables = sources(**dataset)
    for table in OPERATIONAL_TABLES:
        write_export(
            source_tables.table(table.name), f"{tmp_path}/exports/{table.name}"
        )

    for _ in range(2):
        profile_df = load_exports(spark, f"{tmp_path}/exports", warehouse.path)
    assert collect_tables(Sources.read(spark, warehouse.path)) == collect_tables(
        source_tables
    )
    column_stats = {row[:2]: row[2:] for row in rows(profile_df)}
    text_bytes = len("".join(EDGE_CASE_TEXTS[1:]).encode())
    assert column_stats["film", "title"] == (
        len(EDGE_CASE_TEXTS),
        1,
        len(EDGE_CASE_TEXTS) - 1,
        text_bytes,
    )
    assert column_stats["film_actor", "actor_id"] == (0, 0, 0, None)
    assert warehouse.open("film_category").properties()["repeated_rows"] == 3


@pytest.mark.parametrize(
    "table, text",
    [
        (PAYMENT, "rental_id,customer_id,loaded_at\n1,2,2006-01-01 00:00:00\n"),
        (
            PAYMENT,
            "customer_id,rental_id,amount,loaded_at\n1,2,3.00,2006-01-01 00:00:00\n",
        ),
        (PAYMENT, "rental_id,customer_id,amount,loaded_at\n1,2,3.00\n"),
        (
            PAYMENT,
            "rental_id,customer_id,amount,loaded_at\n1,two,3.00,2006-01-01 00:00:00\n",
        ),
        (
            PAYMENT,
            "rental_id,customer_id,amount,loaded_at\n1,2,3.001,2006-01-01 00:00:00\n",
        ),
        (
            PAYMENT,
            'rental_id,customer_id,amount,loaded_at\n1,2,"3,50",2006-01-01 00:00:00\n',
        ),
        (
            PAYMENT,
            "rental_id,customer_id,amount,loaded_at\n1,2,3.00,2006-02-30 00:00:00\n",
        ),
        (FILM, "film_id,title\n1,Title\n"),
        (FILM, 'film_id,title,description\n1,"Stray " quote",text\n'),
    ],
)
def test_rejects_malformed_export(spark, tmp_path, table, text):
    (tmp_path / "part.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE|Unreadable"):
        read_export(spark, str(tmp_path), table).collect()
