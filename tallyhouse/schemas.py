"""Schemas for the election tables, topic messages and raw input datasets."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()

# Column value constraints. They apply to every table that has the column; lengths are in code points.
GENDERS = ("male", "female", "others")
PHONE_LENGTH = 10
MAX_TEXT_LENGTH = 255
SHORT_TEXT_LENGTHS = {"gender": 10, "pincode": 10, "phone_number": 10}


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the named columns."""
    base_fields = [column for schema in base_schemas for column in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """An election table definition. Load jobs enforce its constraints, since Spark does not.

    ``required`` lists the non-nullable columns other than the primary key. ``parents`` maps each foreign key to
    the table whose ``id`` it references.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum allowed length of each string column."""
        text_columns = [
            column.name for column in self.schema if column.dataType == TEXT
        ]
        return {
            name: SHORT_TEXT_LENGTHS.get(name, MAX_TEXT_LENGTH) for name in text_columns
        }


_PERSON = build_schema(id=TEXT, name=TEXT, gender=TEXT, age=INT)

PARTIES = Table(
    "parties", build_schema(id=TEXT, name=TEXT), key=("id",), required=("name",)
)
CONSTITUENCIES = Table(
    "constituencies",
    build_schema(id=TEXT, name=TEXT, state=TEXT),
    key=("id",),
    required=("name", "state"),
)
CANDIDATES = Table(
    "candidates",
    build_schema(_PERSON, photo_url=TEXT, party_id=TEXT, constituency_id=TEXT),
    key=("id",),
    required=("name", "age"),
    parents={"party_id": "parties", "constituency_id": "constituencies"},
)
VOTERS = Table(
    "voters",
    build_schema(
        _PERSON,
        city=TEXT,
        state=TEXT,
        pincode=TEXT,
        phone_number=TEXT,
        constituency_id=TEXT,
    ),
    key=("id",),
    required=("name", "age"),
    parents={"constituency_id": "constituencies"},
)
VOTES = Table(
    "votes",
    build_schema(voter_id=TEXT, candidate_id=TEXT, voting_time=INT),
    key=("voter_id", "candidate_id"),
    required=("voting_time",),
    parents={"voter_id": "voters", "candidate_id": "candidates"},
)

# Listed in load order: parent tables come before the tables that reference them.
ELECTION_TABLES = {
    table.name: table for table in (PARTIES, CONSTITUENCIES, CANDIDATES, VOTERS, VOTES)
}

# A topic message; msg_offset is unique and defines arrival order.
MESSAGE = build_schema(
    msg_offset=BIGINT, msg_time=TIMESTAMP, msg_key=TEXT, msg_value=TEXT
)

# JSON payloads of the ballot topic (voted_time is in epoch seconds) and the tally topic.
BALLOT = build_schema(VOTERS.schema, candidate_id=TEXT, voted_time=INT)
TALLY = build_schema(
    constituency_id=TEXT,
    candidate_id=TEXT,
    vote_count=BIGINT,
    party_name=TEXT,
    constituency_name=TEXT,
    candidate_name=TEXT,
    state=TEXT,
)

# One person record in a response from the person service.
FEED_PERSON = build_schema(
    gender=TEXT,
    name=build_schema(title=TEXT, first=TEXT, last=TEXT),
    dob=build_schema(age=INT),
    location=build_schema(city=TEXT, state=TEXT, postcode=BIGINT),
    phone=TEXT,
    picture=build_schema(large=TEXT),
)

# Schemas of all datasets that a data folder can hold, keyed by name.
DATASETS = {
    **{name: table.schema for name, table in ELECTION_TABLES.items()},
    "ballot_messages": MESSAGE,
    "tally_messages": MESSAGE,
    "register_files": build_schema(file_name=TEXT, list_kind=TEXT, file_text=TEXT),
    "person_feed": build_schema(
        response_id=BIGINT,
        person_kind=TEXT,
        constituency_id=TEXT,
        status_code=INT,
        results=ArrayType(FEED_PERSON),
    ),
    "voter_intake": build_schema(
        build_schema(intake_id=BIGINT, submitted_at=TIMESTAMP), VOTERS.schema
    ),
    "candidate_intake": build_schema(build_schema(intake_id=BIGINT), CANDIDATES.schema),
    "nomination_feed": build_schema(
        build_schema(form_id=BIGINT, arrived_at=TIMESTAMP), CANDIDATES.schema
    ),
}
