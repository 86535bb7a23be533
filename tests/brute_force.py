"""Brute-force reference implementations of the library's algorithms, and random input generators."""

import csv
import io
import random
from collections.abc import Iterable


def reference_osa_distance(a: str, b: str) -> int:
    table = [
        [i + j if i * j == 0 else 0 for j in range(len(b) + 1)]
        for i in range(len(a) + 1)
    ]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i][j] = min(
                table[i - 1][j] + 1,
                table[i][j - 1] + 1,
                table[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            )
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                table[i][j] = min(table[i][j], table[i - 2][j - 2] + 1)
    return table[-1][-1]


def find_pairs_within_distance(
    left_texts: Iterable[str], right_texts: Iterable[str], max_distance: int
) -> list[tuple[str, str, int]]:
    candidates = (
        (a, b, reference_osa_distance(a, b))
        for a in left_texts
        for b in right_texts
        if abs(len(a) - len(b)) <= max_distance
    )
    return [pair for pair in candidates if pair[2] <= max_distance]


def greedy_assignment(
    left_rows: list[tuple], right_rows: list[tuple], max_distance: int = 2
) -> list[tuple[int, int, int]]:
    names = (
        {name for _, name in side if name is not None}
        for side in (left_rows, right_rows)
    )
    distances = {
        (a, b): distance
        for a, b, distance in find_pairs_within_distance(*names, max_distance)
    }
    return assign_in_order(
        (i, j, distances[a, b])
        for i, a in left_rows
        for j, b in right_rows
        if (a, b) in distances
    )


def assign_in_order(
    candidates: Iterable[tuple[int, int, int]],
) -> list[tuple[int, int, int]]:
    matches = []
    matched_left = set()
    matched_right = set()
    for left, right, distance in sorted(
        candidates, key=lambda pair: (pair[2], pair[0], pair[1])
    ):
        if left not in matched_left and right not in matched_right:
            matches.append((left, right, distance))
            matched_left.add(left)
            matched_right.add(right)
    return matches


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def trigram_similarity(a: str, b: str) -> float:
    trigrams_a, trigrams_b = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b)
    )
    return len(trigrams_a & trigrams_b) / max(len(trigrams_a | trigrams_b), 1)


def parse_csv_records(content: str | None) -> list[list[str]]:
    return [
        record
        for record in csv.reader(
            io.StringIO((content or "").lstrip("\ufeff"), newline="")
        )
        if record
    ]


def random_text(
    rng: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def add_typos(rng: random.Random, text: str, alphabet: str, edits: int) -> str:
    for _ in range(edits):
        position = rng.randint(0, len(text))
        head = text[:position]
        tail = text[position:]
        letter = rng.choice(alphabet)
        text = head + rng.choice(
            [
                letter + tail,
                tail[1:],
                letter + tail[1:],
                tail[1:2] + tail[:1] + tail[2:],
            ]
        )
    return text
