"""Registry of named queries, ordered by election stage. Each takes a SparkSession and a data directory path."""

from tallyhouse.plans.audit.ballots import (
    ballot_roll_mismatches,
    late_ballots,
    out_of_constituency_ballots,
    uncounted_votes,
)
from tallyhouse.plans.audit.faults import message_faults
from tallyhouse.plans.audit.ledger import (
    audit_sample_of_votes,
    multiple_votes_in_ledger,
    reconcile_ballots_with_ledger,
    voters_yet_to_vote,
)
from tallyhouse.plans.audit.published import (
    board_discrepancies,
    live_and_certified_leaders,
)
from tallyhouse.plans.audit.registrations import (
    duplicate_registration_clusters,
    similar_name_registrations,
)
from tallyhouse.plans.audit.sketches import (
    approx_delay_quantiles,
    approx_distinct_voters,
    approx_frequent_voter_ids,
)
from tallyhouse.plans.audit.verdicts import ballot_audit
from tallyhouse.plans.board.history import (
    distinct_tally_updates,
    lead_changes,
    tally_regressions,
)
from tallyhouse.plans.board.parties import (
    board_overview,
    constituencies_led_per_party,
    leading_party,
    party_vote_share,
    top_parties,
    top_three_parties_by_seats,
)
from tallyhouse.plans.board.standings import (
    constituencies_by_state,
    constituency_results,
    latest_votes_per_candidate,
    lead_candidate_per_constituency,
    state_results,
)
from tallyhouse.plans.counting.counts import (
    parse_ballots,
    publish_tally_json,
    rebuild_tally_log,
    votes_per_candidate,
    votes_polled_per_constituency,
)
from tallyhouse.plans.counting.lookup import (
    candidate_dimension,
    candidate_dimension_from_database,
)
from tallyhouse.plans.models.anomalies import unusual_polling_scores
from tallyhouse.plans.models.forecast import forecast_final_shares
from tallyhouse.plans.models.propensity import turnout_model
from tallyhouse.plans.models.segments import constituency_segments
from tallyhouse.plans.models.shares import quick_count_estimate, reweighted_party_share
from tallyhouse.plans.polling.casting import cast_ballots
from tallyhouse.plans.polling.ledger import (
    record_ballots_in_ledger,
    replay_ledger_as_messages,
)
from tallyhouse.plans.polling.roll import (
    candidates_by_constituency,
    page_candidate_lists,
    roll_size_and_pages,
    voter_pages,
    voters_on_page,
    voters_without_candidates,
)
from tallyhouse.plans.results.seats import (
    certified_results,
    party_results_by_state,
    victory_margins,
)
from tallyhouse.plans.results.timeline import party_running_totals, seats_led_by_hour
from tallyhouse.plans.results.turnout import (
    party_support_by_age_and_gender,
    turnout_by_age_and_gender,
    turnout_by_constituency,
)
from tallyhouse.plans.setup.election import load_election_tables
from tallyhouse.plans.setup.field import (
    assign_candidate_parties,
    pick_contesting_parties,
    sample_constituencies,
)
from tallyhouse.plans.setup.intake import (
    append_candidates,
    append_voters,
    upsert_voter_roll,
)
from tallyhouse.plans.setup.people import flatten_people
from tallyhouse.plans.setup.registers import read_register_files
from tallyhouse.plans.setup.violations import (
    check_violations,
    foreign_key_violations,
    length_violations,
    not_null_violations,
    primary_key_violations,
)
from tallyhouse.streaming.activity import (
    stream_polling_sessions,
    stream_votes_per_minute,
    stream_votes_polled,
)
from tallyhouse.streaming.alerts import stream_repeat_voter_alerts
from tallyhouse.streaming.archive import stream_archive_ballots
from tallyhouse.streaming.board import (
    election_night_run,
    refresh_results_board,
    serve_results_from_board,
)
from tallyhouse.streaming.confirmations import stream_unconfirmed_ballots
from tallyhouse.streaming.count import live_vote_count
from tallyhouse.streaming.leaders import stream_constituency_leaders
from tallyhouse.streaming.ledger import stream_ballots_to_ledger
from tallyhouse.streaming.nominations import stream_count_with_changing_candidates
from tallyhouse.streaming.rehearsal import rehearse_election
from tallyhouse.streaming.voters import (
    stream_one_vote_per_voter,
    stream_turnout_by_state,
)

QUERIES = {
    query.__name__: query
    for query in (
        read_register_files,
        flatten_people,
        sample_constituencies,
        pick_contesting_parties,
        assign_candidate_parties,
        load_election_tables,
        append_voters,
        append_candidates,
        upsert_voter_roll,
        primary_key_violations,
        not_null_violations,
        length_violations,
        check_violations,
        foreign_key_violations,
        roll_size_and_pages,
        voter_pages,
        voters_on_page,
        page_candidate_lists,
        candidates_by_constituency,
        voters_without_candidates,
        cast_ballots,
        record_ballots_in_ledger,
        replay_ledger_as_messages,
        candidate_dimension,
        candidate_dimension_from_database,
        parse_ballots,
        votes_polled_per_constituency,
        votes_per_candidate,
        publish_tally_json,
        rebuild_tally_log,
        latest_votes_per_candidate,
        lead_candidate_per_constituency,
        constituencies_by_state,
        state_results,
        constituency_results,
        party_vote_share,
        leading_party,
        constituencies_led_per_party,
        top_parties,
        top_three_parties_by_seats,
        board_overview,
        distinct_tally_updates,
        lead_changes,
        tally_regressions,
        ballot_audit,
        uncounted_votes,
        out_of_constituency_ballots,
        ballot_roll_mismatches,
        late_ballots,
        message_faults,
        board_discrepancies,
        live_and_certified_leaders,
        reconcile_ballots_with_ledger,
        voters_yet_to_vote,
        multiple_votes_in_ledger,
        audit_sample_of_votes,
        similar_name_registrations,
        duplicate_registration_clusters,
        approx_distinct_voters,
        approx_delay_quantiles,
        approx_frequent_voter_ids,
        certified_results,
        victory_margins,
        party_results_by_state,
        turnout_by_constituency,
        turnout_by_age_and_gender,
        party_support_by_age_and_gender,
        party_running_totals,
        seats_led_by_hour,
        quick_count_estimate,
        reweighted_party_share,
        turnout_model,
        forecast_final_shares,
        constituency_segments,
        unusual_polling_scores,
        live_vote_count,
        refresh_results_board,
        serve_results_from_board,
        election_night_run,
        rehearse_election,
        stream_ballots_to_ledger,
        stream_count_with_changing_candidates,
        stream_votes_polled,
        stream_votes_per_minute,
        stream_polling_sessions,
        stream_constituency_leaders,
        stream_one_vote_per_voter,
        stream_turnout_by_state,
        stream_repeat_voter_alerts,
        stream_unconfirmed_ballots,
        stream_archive_ballots,
    )
}
