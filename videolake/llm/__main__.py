"""Entry point for `python -m videolake.llm`, which runs a single operator over a lake."""

from videolake.llm import queries
from videolake.llm.cli import main

JOBS = (
    queries.simhash_groups,
    queries.document_languages,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.pseudonymized_documents,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.quality_verdicts,
)

if __name__ == "__main__":
    main({job.__name__: job for job in JOBS})
