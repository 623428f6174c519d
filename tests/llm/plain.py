"""Naive reference implementations used to verify the results of some operators."""

import heapq
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

WHITE_SPACE = " \t\n\x0b\x0c\r"


def sha256_concat(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256_concat(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def _build_merkle_tree(hashes):
    """Return the Merkle root and each leaf's proof path of (left, right) siblings per level."""
    paths, span = [[] for _ in hashes], 1
    while len(hashes) > 1:
        for leaf_index, path in enumerate(paths):
            i = leaf_index // span
            path.append(
                (hashes[i - 1], "") if i % 2 else ("", "".join(hashes[i + 1 : i + 2]))
            )
        hashes, span = [
            sha256_concat(*hashes[i : i + 2]) for i in range(0, len(hashes), 2)
        ], 2 * span
    return hashes[0], paths


def build_merkle_proofs(rows, transform):
    """Yield each row's ID, leaf, subroot, root, siblings, recomputed root and whether they match.

    The root is recomputed from ``transform(row)`` and compared with the original root.
    """
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))
    ):
        groups[row.get("lang") is not None, (row.get("lang") or "").encode()].append(
            row
        )
    trees = [
        (group, *_build_merkle_tree(list(map(leaf_of, group))))
        for _, group in sorted(groups.items())
    ]
    root, subroot_paths = _build_merkle_tree([subroot for _, subroot, _ in trees])
    for (group, subroot, leaf_paths), subroot_path in zip(trees, subroot_paths):
        for row, leaf_path in zip(group, leaf_paths):
            computed_hash = leaf_of(transform(row))
            for left, right in leaf_path + subroot_path:
                computed_hash = sha256_concat(left, computed_hash, right)
            siblings = tuple(filter(None, map("".join, leaf_path + subroot_path)))
            yield row["doc_id"], leaf_of(
                row
            ), subroot, root, siblings, computed_hash, computed_hash == root


def find_faults(rows):
    for index, (_, role, text) in enumerate(rows):
        if not text.strip(WHITE_SPACE):
            yield "blank"
        elif (role, text) in [previous_row[1:] for previous_row in rows[:index]]:
            yield "duplicate"
        else:
            yield None if text.strip(WHITE_SPACE)[-1] in ".!?" else "truncated"


def find_min_cost_repair(
    rows, faults, rerole_cost=3, delete_cost=4, insert_cost=3, truncated_cost=3
):
    """Find edits that make roles alternate by uniform-cost search, breaking ties in ASCII order."""
    heap, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, index, role_initials, turns = heapq.heappop(heap)
        if (index, role_initials) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((index, role_initials))
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, turns
        edits = [("I", insert_cost, role, "") for role in ("user", "assistant")]
        if index < len(rows):
            heapq.heappush(
                heap, (cost + delete_cost, f"{audit}D", index + 1, role_initials, turns)
            )
            if faults[index] in (None, "truncated"):
                (_, role, text), penalty = rows[index], truncated_cost * bool(
                    faults[index]
                )
                edits += [("K", penalty, role, text)]
                edits += [
                    ("R", rerole_cost + penalty, new_role, text)
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, role, text in edits:
            next_state = role_initials + (role or "?")[0], (*turns, (role, text))
            heapq.heappush(
                heap,
                (cost + edit_cost, audit + edit, index + (edit != "I"), *next_state),
            )


def build_repair_reports(turns):
    """Map each ``conv_id`` to its gaps, fault counts, invalid transitions, cost, audit and digest."""
    conversations, reports = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, rows in conversations.items():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        turn_numbers, faults = {row[0] for row in rows} - {None}, list(
            find_faults(rows)
        )
        cost, audit, repaired = find_min_cost_repair(rows, faults)
        reports[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *(Counter(faults)[name] for name in ("blank", "duplicate", "truncated")),
            sum(
                a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
            ),
            cost,
            audit,
            sha256_concat("\n".join(map(":".join, repaired))),
        )
    return reports
