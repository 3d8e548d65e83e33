"""Brute-force reference implementations for verifying the library's results."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from tests.builders import dim, wos


def generate_colliding_records(
    seed: int, size: int = 60
) -> tuple[list[dict], list[dict]]:
    """Generate shuffled records for both sources, with many duplicate titles and DOIs."""
    rng = random.Random(seed)
    titles = [
        None,
        *(f"{prefix}{n}" for n in range(size // 3) for prefix in ("t-", "T_")),
    ]
    dois = [None, *(f"10.5555/{n}" for n in range(size // 2))]

    def generate_records(make_record, type_column: str) -> list[dict]:
        return [
            make_record(record_id, rng.choice(titles), rng.choice(dois))
            | {type_column: rng.choice(["Article"] * 5 + ["Letter"])}
            for record_id in rng.sample(range(size), size)
        ]

    return generate_records(wos, "document_type")[: size // 2], generate_records(
        dim, "publication_type"
    )


def expected_publication_keys(
    wos_rows: Sequence[dict], dim_rows: Sequence[dict]
) -> list[tuple[str, int]]:
    """Return the expected ``(database, record_id)`` keys of the publication list.

    Assumes the input comes from :func:`generate_colliding_records`.
    """

    def deduplicate_by_title(entries: list[tuple]) -> list[tuple]:
        return [
            (sort_key, title, doi)
            for sort_key, title, doi in entries
            if title is None
            or sort_key == min(other[0] for other in entries if other[1] == title)
        ]

    def get_unique_articles(
        rows: Sequence[dict], source_rank: int, title_column: str, type_column: str
    ) -> list[tuple]:
        articles = (row for row in rows if row[type_column] == "Article")
        return deduplicate_by_title(
            [
                ((source_rank, row["record_id"]), row[title_column], row["doi"])
                for row in articles
            ]
        )

    wos_articles = get_unique_articles(wos_rows, 0, "article_title", "document_type")
    wos_dois = {doi for _, _, doi in wos_articles} - {None}
    dim_articles = get_unique_articles(dim_rows, 1, "title", "publication_type")
    candidates = wos_articles + [
        entry for entry in dim_articles if entry[2] not in wos_dois
    ]
    deduplicated = deduplicate_by_title(
        [(sort_key, title and title[2:], doi) for sort_key, title, doi in candidates]
    )
    return sorted(
        (("WoS", "Dimensions")[source_rank], record_id)
        for (source_rank, record_id), _, _ in deduplicated
    )


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components: dict[object, set] = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def trigrams(text: str) -> set[str]:
    return {text[start : start + 3] for start in range(len(text) - 2)}


def area_under_roc(labels_and_scores: Iterable[tuple[bool, float]]) -> float:
    """Return the probability that a positive outscores a negative, counting ties as half."""
    rows = list(labels_and_scores)
    positives = [score for label, score in rows if label]
    negatives = [score for label, score in rows if not label]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
