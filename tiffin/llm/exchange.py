"""Exchange clustering (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998) on a matrix of bigram counts."""

import numpy as np


def exchange_classes(
    bigrams: np.ndarray, classes: int, max_sweeps: int = 10
) -> np.ndarray:
    """Assign each unit to a class, greedily maximizing the likelihood of the class bigram model.

    `bigrams[v, w]` is the number of times unit `w` follows unit `v`. Class 0 is reserved for unit 0, the text boundary.
    Each sweep visits the other units by descending frequency and reassigns each to the class with the largest
    likelihood gain. Stops when the assignments converge or after `max_sweeps` sweeps.
    """
    unit_counts = bigrams.sum(axis=0)
    sorted_units = 1 + np.argsort(-unit_counts[1:], kind="stable")
    assignments = np.zeros(len(bigrams), np.int64)
    assignments[sorted_units] = 1 + np.arange(len(sorted_units)) % (classes - 1)
    transitions = count_class_bigrams(bigrams, assignments, classes)

    for _ in range(max_sweeps):
        prev_assignments = assignments.copy()
        for unit in sorted_units[unit_counts[sorted_units] > 0]:
            old_class = assignments[unit]
            self_loops = bigrams[unit, unit]
            outgoing = np.bincount(assignments, bigrams[unit], classes)
            incoming = np.bincount(assignments, bigrams[:, unit], classes)
            outgoing[old_class] -= self_loops
            incoming[old_class] -= self_loops
            assignments[unit] = new_class = best_class(
                transitions, old_class, outgoing, incoming, self_loops
            )
            if new_class != old_class:
                _update_class_counts(
                    transitions, old_class, -outgoing, -incoming, -self_loops
                )
                _update_class_counts(
                    transitions, new_class, outgoing, incoming, self_loops
                )
        if np.array_equal(prev_assignments, assignments):
            break
    return assignments


def best_class(
    transitions: np.ndarray,
    old_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> int:
    """Return the nonzero class that maximizes the likelihood for a unit currently in `old_class`.

    `transitions` holds the class bigram counts. `outgoing` and `incoming` count the unit's neighbours by class. Both
    exclude `self_loops`, the number of times the unit follows itself.
    """
    remaining = transitions.copy()
    class_totals = transitions.sum(axis=0)
    unit_count = incoming.sum() + self_loops
    _update_class_counts(remaining, old_class, -outgoing, -incoming, -self_loops)
    class_totals[old_class] -= unit_count
    gains = _bigram_gains(remaining, outgoing, incoming, self_loops) - 2 * (
        _n_log_n(class_totals + unit_count) - _n_log_n(class_totals)
    )
    return 1 + int(np.argmax(gains[1:]))


def best_classes(
    transitions: np.ndarray,
    old_classes: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Approximate `best_class` for a batch of words, one per row.

    Assumes the words are rare enough that one reassignment barely changes `transitions`, which makes the gain linear in
    a word's counts. A word moves only if the gain exceeds the cost of encoding its new class, log(number of classes).
    """
    smoothed = transitions + 1
    affinity = np.log(smoothed / np.outer(smoothed.sum(axis=1), smoothed.sum(axis=0)))
    gains = (
        outgoing @ affinity.T
        + incoming @ affinity
        + np.outer(self_loops, affinity.diagonal())
    )
    gains[np.arange(len(old_classes)), old_classes] += np.log(len(transitions))
    return 1 + np.argmax(gains[:, 1:], axis=1)


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    membership = np.eye(classes)[assignments]
    return membership.T @ bigrams @ membership


def _update_class_counts(
    transitions: np.ndarray,
    class_id: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    transitions[class_id] += outgoing
    transitions[:, class_id] += incoming
    transitions[class_id, class_id] += self_loops


def _bigram_gains(
    transitions: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return, for each class, the increase in the sum of n log n over its row and column if the unit is added to it."""
    baseline = _n_log_n(transitions)
    diagonal = transitions.diagonal()
    row_gains = _n_log_n(transitions + outgoing) - baseline
    col_gains = _n_log_n(transitions + incoming[:, None]) - baseline
    diagonal_gains = (
        _n_log_n(diagonal + outgoing + incoming + self_loops) - baseline.diagonal()
    )
    return (
        row_gains.sum(axis=1)
        - row_gains.diagonal()
        + col_gains.sum(axis=0)
        - col_gains.diagonal()
        + diagonal_gains
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
