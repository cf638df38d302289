"""Tests for validating and merging the hourly exports. All JSON bodies, including corrupt ones, are synthetic."""

import json
import random
from datetime import datetime

import pytest

from matinee.sources.feed import (
    FIELDS,
    rental_feed_merge,
    rental_feed_validation,
    validate_changes,
)
from matinee.sources.tables import Sources
from tests.compare import rows

VALID_BODY = '{"rental_id":9,"customer_id":4,"inventory_id":7,"rental_date":"2006-10-05 14:49:24"}'

BODIES_BY_STATUS = {
    "accepted": [
        VALID_BODY,
        ' {\n"rental_id" :\t-0 } ',
        '{"rental_id":9223372036854775807,"customer_id":-9223372036854775808,"rental_date":null}',
        '{"rental_id":"x","rental_id":3}',
        '{"rental_id":3,"customer_id":"x","customer_id":null}',
        '{"rental\\u005fid":3,"rental_date":"2004-02-29\\u002000:00:00"}',
        '{"rental_id":3,"rental_date":"2005-10-16 00:30:00"}',
        '{"rental_id":3,"rental_date":"1582-10-10 00:00:00"}',
        '{"note":{"rental_id":"x","a":1,"a":[{}]},"rental_id":3,"digest":"}]"}',
        '{"rental_id":3,"Customer_Id":"x","note":"' + "long " * 200_000 + '"}',
        '{"rental_id":3,"note":-' + "7" * 1200 + "." + "7" * 1200 + "}",
        '{"rental_id":3,"note":' + "[" * 990 + "]" * 990 + "}",
    ],
    "malformed": [
        None,
        "",
        "null",
        "9",
        '""',
        "[]",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY + " x",
        VALID_BODY + VALID_BODY,
        f"{VALID_BODY},{VALID_BODY}",
        VALID_BODY + "]",
        VALID_BODY + ',{"digest":null}]',
        VALID_BODY.replace('"', "'"),
        '{"rental_id":09}',
        '{"rental_id":+9}',
        '{"rental_id":9,}',
        '{"rental_id":9,"note":NaN}',
        '{"rental_id":9,"note":"a\tb"}',
        '{"rental_id":9,"note":"\\q"}',
        '{"rental_id":9 /* comment */}',
        "{rental_id:9}",
        "\ufeff" + VALID_BODY,
        '{"rental_id":3,"note":0' + "7" * 1200 + "}",
        # Valid JSON, but exceeds the maximum nesting depth of Spark's parser.
        '{"rental_id":3,"note":' + "[" * 1200 + "]" * 1200 + "}",
    ],
    "bad_key": [
        "{}",
        '{"Rental_Id":9}',
        '{"rental_id":3,"rental_id":"3"}',
        *(
            f'{{"rental_id":{key},"customer_id":"x"}}'
            for key in ("null", '"9"', "9.0", "9e0", "true", "[9]", 2**63, 10**1200)
        ),
        '{"rental_id":{"a":1,"a":2}}',
    ],
    "bad_value": [
        *(
            f'{{"rental_id":9,"inventory_id":{value}}}'
            for value in ('"7"', '""', "7.0", "1E400", "false", "{}", -(2**63) - 1)
        ),
        '{"rental_id":9,"customer_id":{"a":1,"a":2}}',
        '{"rental_id":9,"rental_date":20061005}',
        *(
            VALID_BODY.replace("2006-10-05 14:49:24", text)
            for text in (
                "2006-02-30 14:49:24",
                "2006-10-05 24:00:00",
                "2006-10-05 23:59:60",
                "2006-10-05T14:49:24",
                "2006-10-5 14:49:24",
                "2006-10-05 14:49:24.0",
                "2006-10-05 14:49:24\\n",
                "0000-10-05 14:49:24",
                "2006-10-05",
                "",
            )
        ),
    ],
}


def reference_validation(body: str) -> tuple:
    """Return the expected validation status and parsed fields, using Python's strict JSON parser."""

    def is_int64(value) -> bool:
        return type(value) is int and -(2**63) <= value < 2**63

    try:
        fields = [json.loads(body, parse_constant=int).get(name) for name in FIELDS]
    except (ValueError, AttributeError):
        return ("malformed", *[None] * 4)
    *ids, raw_date = fields
    if not is_int64(ids[0]):
        return ("bad_key", *[None] * 4)
    try:
        rental_date = None if raw_date is None else datetime.fromisoformat(raw_date)
    except (ValueError, TypeError):
        return ("bad_value", *[None] * 4)
    if all(value is None or is_int64(value) for value in ids) and (
        raw_date is None or str(rental_date)[:19] == raw_date
    ):
        return ("accepted", *ids, rental_date)
    return ("bad_value", *[None] * 4)


@pytest.mark.parametrize("status", BODIES_BY_STATUS)
def test_assigns_expected_validation_status(frame, status):
    validated_df = validate_changes(
        frame([(body,) for body in BODIES_BY_STATUS[status]], "body string")
    )
    assert [
        (body, actual)
        for body, actual in rows(validated_df, "body", "status")
        if actual != status
    ] == []


def test_validation_matches_reference_parser_on_fuzzed_bodies(frame):
    rng = random.Random(0)
    fragments = [
        *'{}[]",:.-e0 9\\\t',
        "null",
        '"rental_id":',
        ',"customer_id":1',
        ',"note":{"a":[1]}',
        "},{",
        "",
    ]
    bodies = set()
    while len(bodies) < 20_000:
        body = VALID_BODY
        for _ in range(rng.randrange(1, 4)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.randrange(3) :]
            )
        bodies.add(body)
    validated = rows(
        validate_changes(frame([(body,) for body in bodies], "body string"))
    )
    assert [
        (body, *result)
        for body, *result in validated
        if tuple(result) != reference_validation(body)
    ] == []


def test_rejected_changes_are_quarantined_once_with_their_body(
    spark, tables, warehouse
):
    source_dir = tables(
        rental_feed=[(1, "2006-10-06", VALID_BODY), *[(2, "2006-10-06", "cut off")] * 2]
    )
    for _ in range(2):
        validated_df = rental_feed_validation(spark, source_dir, warehouse.path)
    assert rows(validated_df, "change_id", "deliveries", "status") == [
        (1, 1, "accepted"),
        (2, 2, "malformed"),
    ]
    assert rows(warehouse.read("rental_quarantine"), "change_id", "status", "body") == [
        (2, "malformed", "cut off")
    ]
    assert rows(warehouse.read("rental_changes"), "change_id", "rental_id") == [(1, 9)]


def test_merge_is_idempotent_and_ignores_stale_changes(spark, tables, warehouse):
    rentals = [
        (8, 1, 1, "2006-01-01", "2006-01-01"),
        (9, 1, 1, "2006-01-01", "2006-01-01"),
    ]
    feed = [
        (5, "2006-10-06", '{"rental_id":9}'),
        (4, "2006-10-07", VALID_BODY),
        (6, "2006-10-06", '{"rental_id":10,"customer_id":2}'),
    ]
    merged_df = rental_feed_merge(
        spark, tables(rental=rentals, rental_feed=feed), warehouse.path
    )
    assert rows(merged_df, "rental_id", "customer_id", "change_id", "action") == [
        (8, 1, None, "kept"),
        (9, None, 5, "updated"),
        (10, 2, 6, "inserted"),
    ]
    stale_change_dir = tables(rental_feed=[*feed, (3, "2006-10-09", VALID_BODY)])
    assert rows(rental_feed_merge(spark, stale_change_dir, warehouse.path)) == rows(
        merged_df
    )
    assert rows(Sources.read(spark, warehouse.path).rental) == rows(
        merged_df.drop("change_id", "action")
    )
