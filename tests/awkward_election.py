"""Generate a small election dataset that covers a wide range of edge cases and data quality issues.

All people, phone numbers and corrupted messages are synthetic. Values are drawn from short lists, so ties,
duplicates and near-duplicates are common, and one hot key accounts for about a third of each large table.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import OPENING, OPENING_SECOND, add_file

OVERLONG_TEXT = "é" * 256
PARTY_IDS = ["QVL", "ZHF", "P1", "p1", "P1 ", "P2", "IDLE"]
PARTY_NAMES = [
    "Valley",
    "Harbour",
    'The "Kites", é',
    "valley",
    "Valley",
    "Back\\slash\t😀",
    "Idle",
]
SEATS = [
    ("K1", "Tessomar", "Orvanth"),
    ("K2", "Tessomar", "Kelm"),
    ("K3", "TESSOMAR", "Orvanth"),
    ("K1 ", "Tessomar ", "orvanth"),
    ("", "", "Kelm"),
    ("K6", "Uncontested", "Kelm"),
    ("K7", "Deserted", "Isles"),
]
SEAT_CHOICES = ["K1"] * 5 + ["K2", "K2", "K3", "K3", "K1 ", "", "K9", None]
NAMES = [
    "Ann Lee",
    "ann  lee ",
    "Anne Lee",
    "Ann Le",
    "Ann Lea",
    "Nan Lee",
    "Änn Lee",
    "Ann L😀e",
]
NAMES += ["", "A", "b", "Bo Ray"]
GENDERS = ["male", "female"] * 5 + ["others", None, "Male", "", "prefers not to say"]
AGES = [18, 19, 40, 40, 40, 41, 70, 0, -3, 130]
PINCODES = ["011", "011", "11", "022", "033", "044", "", None, "01234567890"]
PHONES = [f"00000000{number:02d}" for number in range(12)] + [
    None,
    None,
    "",
    "123",
    "😀" * 10,
    "01234567890",
]
HOME_STATES = ["Kelm"] * 9 + [OVERLONG_TEXT]
EDGE_CASE_TIMES = [0, -1, -3601, 2**31 - 1, -(2**31)]
MALFORMED_MESSAGES = [
    None,
    "",
    " ",
    "ok",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"id":"v1"}]',
    "{'id':'v1'}",
    "{}",
]
INVALID_NUMBERS = ["12", 1.5, 3.0, True, None, [1], {"id": "v2"}, 10**30]


def write_edge_case_election(folder: Path, seed: int, num_files: int = 3) -> str:
    """Write each dataset in random row order, split across multiple files."""
    rng = random.Random(seed)
    for name, rows in _ElectionGenerator(rng).datasets().items():
        rng.shuffle(rows)
        for file_index in range(num_files):
            add_file(folder, name, rows[file_index::num_files])
    return str(folder)


class _ElectionGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice
        self.candidates = [self.candidate(f"c{i}") for i in range(30)]
        self.voters = [self.voter(f"v{i}") for i in range(200)]
        self.voters += [
            self.voter(edge_case_id)
            for edge_case_id in ("", "V1", "v1 ", "7", "😀", "～")
        ]
        self.ballots = [self.ballot() for _ in range(500)]

    def datasets(self) -> dict[str, list[dict]]:
        ballots_with_duplicates = self.ballots + self.chance.choices(
            self.ballots[:20], k=100
        )
        responses = [self.response(i) for i in range(40)]
        return {
            "parties": [
                {"id": party_id, "name": name}
                for party_id, name in zip(PARTY_IDS, PARTY_NAMES)
            ],
            "constituencies": [
                dict(zip(("id", "name", "state"), seat)) for seat in SEATS
            ],
            "candidates": list(self.candidates),
            "voters": list(self.voters),
            "votes": self.ledger(),
            "ballot_messages": self.topic(
                ballots_with_duplicates, ["age", "voted_time"], too_big=2**31
            ),
            "tally_messages": self.topic(
                [self.update() for _ in range(400)] * 2, ["vote_count"], too_big=2**63
            ),
            "register_files": self.register(),
            "person_feed": responses + responses[:1] * 20 + responses[1:4],
            "voter_intake": self.forms(self.voter, "v", 150),
            "candidate_intake": (nominations := self.forms(self.candidate, "c", 15)),
            "nomination_feed": [
                form | {"form_id": form["intake_id"], "arrived_at": OPENING}
                for form in nominations
            ],
        }

    def sometimes(self, probability: float) -> bool:
        return self.chance.random() < probability

    def person(self, person_id: str | None) -> dict:
        return {
            "id": person_id,
            "name": self.pick(NAMES),
            "gender": self.pick(GENDERS),
            "age": self.pick(AGES),
        }

    def candidate(self, candidate_id: str | None) -> dict:
        return self.person(candidate_id) | {
            "photo_url": self.pick(
                ["photo"] * 6 + [None, "", OVERLONG_TEXT, OVERLONG_TEXT[1:]]
            ),
            "party_id": self.pick(PARTY_IDS[:-1] * 2 + [None, "GONE", "P2 "]),
            "constituency_id": self.pick(SEAT_CHOICES),
        }

    def voter(self, voter_id: str | None) -> dict:
        return self.person(voter_id) | {
            "city": self.pick(
                ["Town"] * 8 + ['Line\nbreak\t"\\\x01', None, OVERLONG_TEXT]
            ),
            "state": self.pick(["Orvanth", "Abroad", None]),
            "pincode": self.pick(PINCODES),
            "phone_number": self.pick(PHONES),
            "constituency_id": self.pick([*SEAT_CHOICES, "K6"]),
        }

    def ballot(self) -> dict:
        voter = (
            self.voters[1]
            if self.sometimes(1 / 3)
            else self.pick(self.voters[40:] + [self.voter("ghost")] * 5)
        )
        local_ids = [
            row["id"]
            for row in self.candidates
            if row["constituency_id"] == voter["constituency_id"]
        ]
        candidate_id = (
            self.pick(local_ids)
            if local_ids and self.sometimes(0.7)
            else f"c{self.chance.randrange(40)}"
        )
        epoch_seconds = (
            OPENING_SECOND
            + 900 * self.chance.randrange(44)
            + self.pick([0, 0, 1, 59, 60, 61, 899])
        )
        voter_fields = self.voter(voter["id"]) if self.sometimes(0.1) else voter
        voted_time = (
            self.pick(EDGE_CASE_TIMES) if self.sometimes(0.02) else epoch_seconds
        )
        return voter_fields | {"candidate_id": candidate_id, "voted_time": voted_time}

    def ledger(self) -> list[dict]:
        times = {}
        for ballot in self.ballots[100:] + [self.ballot() for _ in range(40)]:
            drift = (
                0
                if ballot["voted_time"] in EDGE_CASE_TIMES
                else self.pick([0, 0, 0, 0, 60, -60, 61, -61])
            )
            times[ballot["id"], ballot["candidate_id"]] = ballot["voted_time"] + drift
        return [
            {"voter_id": key[0], "candidate_id": key[1], "voting_time": time}
            for key, time in times.items()
        ]

    def update(self) -> dict:
        candidate_index = 0 if self.sometimes(1 / 3) else self.chance.randrange(60)
        constituency_id, name, state = (
            self.pick(SEATS) if self.sometimes(0.1) else SEATS[candidate_index % 5]
        )
        return {
            "constituency_id": None if candidate_index % 13 == 12 else constituency_id,
            "candidate_id": f"c{candidate_index}",
            "vote_count": self.chance.randrange(-1, 9)
            + (2**40 if candidate_index == 7 else 0),
            "party_name": (
                None if candidate_index % 11 == 10 else PARTY_NAMES[candidate_index % 7]
            ),
            "constituency_name": name,
            "candidate_name": self.pick(NAMES[:2]),
            "state": state,
        }

    def topic(
        self, payloads: list[dict], numeric_fields: list[str], too_big: int
    ) -> list[dict]:
        offsets = sorted(self.chance.sample(range(-50, 10**4), len(payloads) - 2)) + [
            2**62,
            2**62 + 1,
        ]
        return [
            {
                "msg_offset": offset,
                "msg_time": OPENING + timedelta(seconds=i * 7.3),
                "msg_key": "unused",
                "msg_value": self.corrupt(dict(payload), numeric_fields, too_big),
            }
            for i, (offset, payload) in enumerate(
                zip(offsets, self.chance.sample(payloads, len(payloads)))
            )
        ]

    def corrupt(
        self, payload: dict, numeric_fields: list[str], too_big: int
    ) -> str | None:
        field = self.pick(list(payload))
        if self.sometimes(0.1):
            payload[field.upper()] = payload.pop(field)
        elif self.sometimes(0.1):
            payload[field] = self.pick([None, 7])
        elif self.sometimes(0.1):
            payload[self.pick(numeric_fields)] = self.pick([*INVALID_NUMBERS, too_big])
        payload["extra"] = {"id": "inner"}
        text = json.dumps(
            payload, ensure_ascii=self.sometimes(0.5), sort_keys=self.sometimes(0.5)
        )
        if self.sometimes(0.1):
            truncated = text[: self.chance.randrange(len(text))]
            return self.pick(
                [*MALFORMED_MESSAGES, truncated, text[:-1], text + "]", text + text]
            )
        return self.pick([text, f" {text}\n"])

    def register(self) -> list[dict]:
        def make_entry() -> dict:
            values = {
                "id": self.pick([*SEAT_CHOICES, *PARTY_IDS, 12, OVERLONG_TEXT]),
                "name": self.pick([*PARTY_NAMES, None, OVERLONG_TEXT]),
                "state": self.pick(["Orvanth", "Kelm", "", None, OVERLONG_TEXT]),
            }
            return {
                name.title() if self.sometimes(0.05) else name: value
                for name, value in values.items()
            }

        texts = [
            json.dumps([make_entry() for _ in range(12)], indent=self.pick([None, 2]))
            for _ in range(6)
        ]
        texts += [
            "",
            "[]",
            "null",
            texts[0][:-1],
            texts[0] + "x",
            '{"id":"K8","name":"Lone"}',
        ]
        texts += [
            '[{"id":"K8","name":"Mixed"},3]',
            '[null,{"id":"K8","name":"Gap"}]',
            '[[{"id":"K8"}]]',
        ]
        kinds = ("parties", "constituencies")
        return [
            {"file_name": f"list{i}.json", "list_kind": kinds[i % 2], "file_text": text}
            for i, text in enumerate(texts)
        ]

    def response(self, index: int) -> dict:
        def inject_nulls(values: dict) -> dict | None:
            with_nulls = {
                name: None if self.sometimes(0.08) else value
                for name, value in values.items()
            }
            return None if self.sometimes(0.05) else with_nulls

        def make_person() -> dict | None:
            name = {
                "title": self.pick(["Mx", "", None]),
                "first": self.pick([*NAMES, OVERLONG_TEXT]),
                "last": "Ray",
            }
            postcode = self.pick([11, 22, 33, -4, 10**10])
            return inject_nulls(
                {
                    "gender": self.pick(GENDERS),
                    "name": inject_nulls(
                        name if self.sometimes(0.9) else dict.fromkeys(name)
                    ),
                    "dob": inject_nulls({"age": self.pick(AGES)}),
                    "location": inject_nulls(
                        {
                            "city": "Town",
                            "state": self.pick(HOME_STATES),
                            "postcode": postcode,
                        }
                    ),
                    "phone": self.pick(PHONES),
                    "picture": inject_nulls(
                        {"large": self.pick(["photo"] * 4 + [OVERLONG_TEXT])}
                    ),
                }
            )

        return {
            "response_id": 3 * index,
            "person_kind": self.pick(["voter", "candidate"]),
            "constituency_id": self.pick(SEAT_CHOICES),
            "status_code": self.pick([200] * 6 + [503]),
            "results": (
                None
                if self.sometimes(0.1)
                else [make_person() for _ in range(self.chance.randrange(9))]
            ),
        }

    def forms(self, make_record, prefix: str, start_id: int) -> list[dict]:
        def make_form(index: int) -> dict:
            person_id = (
                "hot"
                if self.sometimes(1 / 3)
                else f"{prefix}{start_id + self.chance.randrange(80)}"
            )
            submitted_at = self.pick(
                [None, *(OPENING - timedelta(days=days) for days in range(3))]
            )
            row = make_record(person_id) | {
                "intake_id": 5 * index - 20,
                "submitted_at": submitted_at,
            }
            if self.sometimes(0.15):
                row |= self.pick(
                    [
                        {"id": None},
                        {"name": None},
                        {"age": None},
                        {"id": OVERLONG_TEXT},
                        {"name": OVERLONG_TEXT},
                    ]
                )
            return row

        existing_voter_forms = [
            row | {"intake_id": 10**6 + i} for i, row in enumerate(self.voters[:20])
        ]
        return [make_form(i) for i in range(300)] + (
            existing_voter_forms if prefix == "v" else []
        )
