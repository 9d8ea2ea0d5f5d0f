"""CLI entry point: ``python -m skyledger.llm <report> --data-dir <folder> [options]``."""

from skyledger.cli import main
from skyledger.llm import queries

REPORTS = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.filter_interactions,
    queries.repeating_runs,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.secret_spans,
    queries.language_model_scores,
    queries.nearest_neighbours,
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.token_file_round_trip,
    queries.warc_round_trip,
]

main(queries={report.__name__: report for report in REPORTS})
