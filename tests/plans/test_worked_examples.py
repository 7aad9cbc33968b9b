"""Small inputs whose results were worked out by hand, apart from both the jobs and their SQL.

The people, phone numbers and broken messages are made up for the tests.
"""

import json
from collections import Counter
from datetime import timedelta

import pytest

from tallyhouse.functions.times import HOUR, QUARTER_HOUR
from tallyhouse.queries import QUERIES
from tests.support import (
    OPENING,
    OPENING_SECOND,
    SMALL_ELECTION,
    to_multiset,
    ballot,
    candidate,
    make_messages,
    vote,
    voter,
    write_folder,
)

OVERLONG_TEXT = "é" * 256


def time_after_opening(seconds: int):
    return OPENING + timedelta(seconds=seconds)


def update(seat: str | None, candidate_id: str, count: int | str, **fields) -> dict:
    return {
        "constituency_id": seat,
        "candidate_id": candidate_id,
        "vote_count": count,
        **fields,
    }


def register(kind: str, *entries: dict) -> dict:
    return {
        "file_name": f"{kind}.json",
        "list_kind": kind,
        "file_text": json.dumps(entries),
    }


def with_intake_ids(*forms: dict) -> list[dict]:
    return [form | {"intake_id": number} for number, form in enumerate(forms, 1)]


# c1 (Reds) and c2 (Blues) stand in Hill, c3 (Reds) is unopposed in Dale, and nobody votes for c4 (no party) in Moor.
# v1 votes twice in the same second, v3 votes outside their constituency, and v5 and v6 do not vote.
LEDGER = {
    "parties": SMALL_ELECTION["parties"],
    "constituencies": [
        *SMALL_ELECTION["constituencies"],
        {"id": "K3", "name": "Moor", "state": "North"},
    ],
    "candidates": [
        *SMALL_ELECTION["candidates"],
        candidate("c4", None, "K3"),
        candidate("c5", "P1", None),
    ],
    "voters": [
        voter("v1", age=19, gender="male"),
        voter("v2", age=20, gender="male"),
        voter("v3", age=29),
        voter("v4", age=20, constituency_id="K2"),
        voter("v5", age=19),
        voter("v6", age=20, constituency_id="K2"),
    ],
    "votes": [
        vote("v1", "c2"),
        vote("v1", "c1"),
        vote("v2", "c2", 2 * HOUR),
        vote("v3", "c3", QUARTER_HOUR - 1),
        vote("v4", "c3", QUARTER_HOUR),
        vote("ghost", "nobody", 5 * HOUR),
    ],
}

UPDATES = {
    "tally_messages": make_messages(
        update("K1", "a", 2),
        update("K1", "b", 2),
        update("K1", "b", 3),
        update("K1", "b", 1),
        update("K1", "b", 2),
        update("K1", "b", 3),
        update("K1", "a", 4),
        update(None, "a", 9),
        update(None, "a", 8),
        update("K1", "b", "7"),
    )
}

# Every constraint of every table is broken once, next to a value that just keeps it.
INTAKE_DATA = {
    **SMALL_ELECTION,
    "voters": [voter("v1")],
    "register_files": [
        register(
            "parties",
            {"id": "P1", "name": ""},
            {"id": "P1"},
            {"name": OVERLONG_TEXT, "state": OVERLONG_TEXT},
        ),
        register(
            "constituencies",
            {"id": "K1", "state": OVERLONG_TEXT},
            {"id": "k1", "name": OVERLONG_TEXT[1:]},
        ),
    ],
    "candidate_intake": with_intake_ids(
        candidate("c1", "p1", "", gender="Male", photo_url=OVERLONG_TEXT),
        candidate("c1", None, None, name=None, age=None, gender="others"),
    ),
    "voter_intake": with_intake_ids(
        voter(
            None,
            name=None,
            age=None,
            gender="",
            phone_number="0" * 11,
            pincode="0" * 11,
            constituency_id="K1 ",
        ),
        voter("", phone_number="😀" * 10, pincode="0" * 10, gender="female"),
    ),
    "ballot_messages": make_messages(
        ballot("v1", "c1"),
        ballot("v1", "c1", 1),
        ballot("V1", "c9"),
        ballot("v1", None),
        "junk",
    ),
}

ANN = {
    "name": {"title": None, "first": "Ann", "last": ""},
    "dob": {"age": 30},
    "location": {"postcode": 7},
}
RESPONSE = {
    "response_id": 1,
    "person_kind": "voter",
    "constituency_id": "K1",
    "status_code": 200,
    "results": [ANN, None],
}
CANDIDATE_DETAILS = {
    "party_name": "Reds",
    "constituency_name": "Hill",
    "candidate_name": "Candidate c1",
    "state": "North",
}

# Each query's input and its whole result.
EXAMPLES = {
    "certified_results": (
        LEDGER,
        [
            ("K1", "c1", "Candidate c1", "Reds", 1, 0.5, 1, "tied"),
            ("K1", "c2", "Candidate c2", "Blues", 1, 0.5, 1, "tied"),
            ("K2", "c3", "Candidate c3", "Reds", 1, 1.0, 1, "won"),
            ("K3", "c4", "Candidate c4", None, 0, None, 1, "no_votes"),
        ],
    ),
    "victory_margins": (
        LEDGER,
        [("K1", "c2", 2, "c1", 1, 1, False), ("K2", "c3", 2, None, 2, 1, True)],
    ),
    "party_results_by_state": (
        LEDGER,
        [
            ("North", "P1", "Reds", 1, 0, 1, 0.333333333),
            ("North", "P2", "Blues", 1, 1, 2, 0.666666667),
            ("South", "P1", "Reds", 1, 1, 2, 1.0),
            (None, "P1", "Reds", 2, 1, 3, 0.6),
            (None, "P2", "Blues", 1, 1, 2, 0.4),
        ],
    ),
    "party_running_totals": (
        LEDGER,
        [
            (OPENING, "Reds", 2, 2, 0.666666667),
            (OPENING, "Blues", 1, 1, 0.333333333),
            (time_after_opening(QUARTER_HOUR), "Reds", 1, 3, 0.75),
            (time_after_opening(QUARTER_HOUR), "Blues", 0, 1, 0.25),
            (time_after_opening(2 * HOUR), "Reds", 0, 3, 0.6),
            (time_after_opening(2 * HOUR), "Blues", 1, 2, 0.4),
        ],
    ),
    "seats_led_by_hour": (
        LEDGER,
        [
            (time_after_opening(HOUR), "Reds", 2),
            (time_after_opening(3 * HOUR), "Reds", 1),
            (time_after_opening(3 * HOUR), "Blues", 1),
        ],
    ),
    "turnout_by_constituency": (
        LEDGER,
        [
            ("K1", "Hill", "North", 4, 3, 0.75, 0.75),
            ("K2", "Dale", "South", 2, 1, 0.5, 0.5),
            ("K3", "Moor", "North", 0, 0, None, 0.75),
        ],
    ),
    "turnout_by_age_and_gender": (
        LEDGER,
        [
            ("age_gender", 10, "male", 1, 1, 1.0),
            ("age_gender", 10, None, 1, 0, 0.0),
            ("age_gender", 20, "male", 1, 1, 1.0),
            ("age_gender", 20, None, 3, 2, 0.666666667),
            ("age", 10, None, 2, 1, 0.5),
            ("age", 20, None, 4, 3, 0.75),
            ("gender", None, "male", 2, 2, 1.0),
            ("gender", None, None, 4, 2, 0.5),
            ("all", None, None, 6, 4, 0.666666667),
        ],
    ),
    "lead_changes": (
        UPDATES,
        [(0, "K1", "a", None, 2), (2, "K1", "b", "a", 3), (6, "K1", "a", "b", 4)],
    ),
    "tally_regressions": (
        UPDATES,
        [(3, "K1", "b", 1, 3), (4, "K1", "b", 2, 3), (8, None, "a", 8, 9)],
    ),
    "late_ballots": (
        {
            "ballot_messages": make_messages(
                ballot("v1", "c1", 100),
                ballot("v2", "c1", 40),
                ballot(None, None, 39, None),
                "junk",
                ballot("v3", "c3", 500, "K2"),
            )
        },
        [("K1", 2, 0, 60), (None, 1, 1, 61), ("K2", 1, 0, 0)],
    ),
    "ballot_roll_mismatches": (
        {
            "voters": [voter("v1", pincode="011"), voter("v2", pincode="11")],
            "ballot_messages": make_messages(
                voter("v1", pincode=11, age=None, city=""),
                voter("v2", pincode=11),
                voter("V1"),
            ),
        },
        [
            (0, "age", "v1", None, "40"),
            (0, "city", "v1", "", None),
            (0, "pincode", "v1", "11", "011"),
        ],
    ),
    "reconcile_ballots_with_ledger": (
        {
            "votes": [
                vote(voter_id, "c1")
                for voter_id in ("agrees", "unsent", "untimed", "twice")
            ],
            "ballot_messages": make_messages(
                *(
                    ballot(voter_id, "c1")
                    for voter_id in ("agrees", "unrecorded", "twice", None)
                ),
                ballot("twice", "c1", 5),
                ballot("untimed", "c1") | {"voted_time": None},
            ),
        },
        [
            ("unsent", "c1", "ledger_only", 0, None, OPENING_SECOND),
            ("unrecorded", "c1", "topic_only", 1, OPENING_SECOND, None),
            ("untimed", "c1", "time_differs", 1, None, OPENING_SECOND),
            ("twice", "c1", "repeated", 2, OPENING_SECOND, OPENING_SECOND),
        ],
    ),
    "flatten_people": (
        {
            "person_feed": [
                RESPONSE,
                RESPONSE,
                RESPONSE | {"response_id": 2, "status_code": 503},
            ]
        },
        [
            (1, 1, "voter", "K1", "Ann ", None, 30, None, None, "7", None, None),
            (1, 2, "voter", "K1", *[None] * 8),
        ],
    ),
    "primary_key_violations": (
        INTAKE_DATA,
        [
            ("parties", "P1", None, "repeated_key", 2),
            ("parties", None, None, "null_key", 1),
            ("candidates", "c1", None, "repeated_key", 2),
            ("voters", None, None, "null_key", 1),
            ("votes", "v1", "c1", "repeated_key", 2),
            ("votes", "v1", None, "null_key", 1),
            ("votes", None, None, "null_key", 1),
        ],
    ),
    "not_null_violations": (
        INTAKE_DATA,
        [
            ("parties", "parties.json", 2, "name"),
            ("constituencies", "constituencies.json", 1, "name"),
            ("constituencies", "constituencies.json", 2, "state"),
            ("candidates", "candidate_intake", 2, "name"),
            ("candidates", "candidate_intake", 2, "age"),
            ("voters", "voter_intake", 1, "name"),
            ("voters", "voter_intake", 1, "age"),
            ("votes", "ballot_messages", 4, "voting_time"),
        ],
    ),
    "length_violations": (
        INTAKE_DATA,
        [
            ("parties", "parties.json", 3, "name", 256, 255),
            ("constituencies", "constituencies.json", 1, "state", 256, 255),
            ("candidates", "candidate_intake", 1, "photo_url", 256, 255),
            ("voters", "voter_intake", 1, "pincode", 11, 10),
            ("voters", "voter_intake", 1, "phone_number", 11, 10),
        ],
    ),
    "check_violations": (
        INTAKE_DATA,
        [
            ("candidates", 1, "gender", "Male"),
            ("voters", 1, "gender", ""),
            ("voters", 1, "phone_number", "0" * 11),
        ],
    ),
    "foreign_key_violations": (
        INTAKE_DATA,
        [
            ("candidates", 1, "party_id", "p1"),
            ("candidates", 1, "constituency_id", ""),
            ("voters", 1, "constituency_id", "K1 "),
            ("votes", 2, "voter_id", "V1"),
            ("votes", 2, "candidate_id", "c9"),
        ],
    ),
    "board_discrepancies": (
        {
            **SMALL_ELECTION,
            "tally_messages": make_messages(
                update("K1", "c1", 1, **CANDIDATE_DETAILS),
                update(
                    None,
                    "c2",
                    1,
                    **CANDIDATE_DETAILS | {"candidate_name": "Candidate c2"},
                ),
                update("K1", "c9", 1, candidate_name="Stranger"),
            ),
        },
        [
            ("c2", "constituency_id", None, "K1"),
            ("c2", "party_name", "Reds", "Blues"),
            ("c3", "never_reported", None, "Candidate c3"),
            ("c9", "not_in_lookup", "Stranger", None),
        ],
    ),
    "live_and_certified_leaders": (
        {
            **LEDGER,
            "ballot_messages": make_messages(
                ballot("v1", "c1"), *[ballot("v2", "c2")] * 2, ballot("v4", "c3")
            ),
        },
        [("K1", "c2", 2, "c1", 1, False), ("K2", "c3", 1, "c3", 1, True)],
    ),
    "message_faults": (
        {
            "ballot_messages": [
                sent | {"msg_key": "v1"}
                for sent in make_messages(
                    ballot("v1", "c1"),
                    "junk",
                    ballot("v2", None, 2),
                    ballot("v1", "c1", 4),
                    None,
                )
            ],
            "tally_messages": make_messages(
                update("K1", "c1", -1, **CANDIDATE_DETAILS), first_offset=HOUR
            ),
        },
        [
            ("ballot_messages", OPENING, "unreadable", 2, 1),
            ("ballot_messages", OPENING, "no_candidate_id", 1, 2),
            ("ballot_messages", OPENING, "wrong_key", 1, 2),
            ("ballot_messages", OPENING, "future_time", 1, 3),
            ("tally_messages", time_after_opening(HOUR), "negative_count", 1, HOUR),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(tmp_path_factory, start_checks):
    root = tmp_path_factory.mktemp("examples")
    return start_checks(
        lambda session, name: to_multiset(
            QUERIES[name](session, write_folder(root / name, **EXAMPLES[name][0]))
        )
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_gives_the_rows_worked_out_by_hand(results, name):
    assert results[name].result() == Counter(EXAMPLES[name][1])
