"""Plan sequence packing by solving the bin packing configuration LP over a length histogram.

A configuration is a multiset of lengths that fits in one sequence. The linear program (LP) chooses
how often to use each configuration so that all pieces are covered with the fewest sequences. Its size
depends only on the capacity, not on the corpus. Throughout this module, ``counts[n]`` is the number
of pieces of length ``n``, and the last index is the capacity.
"""

from collections import Counter, defaultdict
from itertools import chain, compress

import numpy as np

Configuration = tuple[int, ...]
ConfigurationCounts = dict[Configuration, float]

_FIRST_PRICINGS, _LATER_PRICINGS = 24, 6
_UPDATES_PER_PRICING = 60
_SHARPNESS = 500
_TRIAL_SHARE, _NEGLIGIBLE_SHARE = 0.2, 1e-4
_FRACTION_FIXED_PER_SOLUTION = 0.6


def find_best_configurations(
    prices: np.ndarray, counts: np.ndarray
) -> list[Configuration]:
    """For each length present, return the highest-value configuration that contains it.

    All results come from one bounded knapsack table. Each length is split into bundles of 1, 2, 4, ... pieces,
    so the table never uses more pieces than are available.
    """
    capacity = len(counts) - 1
    lengths = np.flatnonzero(counts)
    best_values, bundles = np.zeros(capacity + 1), []
    for length in lengths.tolist():
        remaining = min(int(counts[length]), capacity // length)
        n_pieces = 1
        while n_pieces := min(n_pieces, remaining):
            size = n_pieces * length
            candidate_values = best_values[:-size] + n_pieces * prices[length]
            improves = candidate_values > best_values[size:]
            if improves.any():
                np.maximum(best_values[size:], candidate_values, out=best_values[size:])
                bundles.append(
                    (length, n_pieces, np.concatenate([np.zeros(size, bool), improves]))
                )
            remaining = remaining - n_pieces
            n_pieces = 2 * n_pieces

    configs = [[length] for length in lengths.tolist()]
    free_space = capacity - lengths
    for length, n_pieces, improves in reversed(bundles):
        config_indices = np.flatnonzero(improves[free_space])
        free_space[config_indices] -= n_pieces * length
        for i in config_indices.tolist():
            configs[i] += [length] * n_pieces
    feasible_configs = (
        config[config.count(config[0]) > int(counts[config[0]]) :] for config in configs
    )
    return [tuple(sorted(config, reverse=True)) for config in feasible_configs]


def _update_weights(
    solution: ConfigurationCounts, prices: np.ndarray, counts: np.ndarray
) -> ConfigurationCounts:
    """Run multiplicative weights updates over the known configurations, modifying ``prices`` in place.

    Each length has weight ``exp(sharpness * price)``, which increases while the length is under-covered and
    decreases while it is over-covered. A configuration is used in proportion to the product of its pieces'
    weights, so configurations whose value exceeds their cost of one sequence displace the others.
    """
    piece_lengths = np.fromiter(chain.from_iterable(solution), np.int64)
    config_sizes = np.array([len(config) for config in solution])
    config_indices = np.repeat(np.arange(len(solution)), config_sizes)
    initial_weights = np.fromiter(solution.values(), float)
    demand = np.maximum(counts, 1)
    # The step sizes of a configuration's pieces sum to less than 2, which keeps the updates stable.
    max_config_sizes = np.ones(len(counts), np.int64)
    np.maximum.at(max_config_sizes, piece_lengths, config_sizes[config_indices])
    step_sizes = (
        0.9 * (counts > 0) * (1 / max_config_sizes + np.linspace(0, 1, len(counts)))
    )
    for _ in range(_UPDATES_PER_PRICING):
        weights = initial_weights * np.exp(
            np.clip(
                _SHARPNESS * (np.bincount(config_indices, prices[piece_lengths]) - 1),
                -50,
                50,
            )
        )
        coverage = np.bincount(piece_lengths, weights[config_indices], len(counts))
        prices[:] = np.maximum(
            prices
            - step_sizes / _SHARPNESS * np.log(np.maximum(coverage / demand, 1e-2)),
            0,
        )
    shares = np.bincount(
        config_indices, weights[config_indices] / coverage[piece_lengths]
    )
    return dict(compress(zip(solution, weights.tolist()), shares > _NEGLIGIBLE_SHARE))


def solve_lp_relaxation(
    solution: ConfigurationCounts, prices: np.ndarray, counts: np.ndarray, n_rounds: int
) -> ConfigurationCounts:
    """Improve the fractional ``solution`` and the ``prices`` with ``n_rounds`` of column generation."""
    lengths = np.flatnonzero(counts)
    # Jitter the prices so that ties between configurations are broken differently in each round.
    rng = np.random.default_rng(0)
    supply = counts.tolist()
    for _ in range(n_rounds):
        candidates = find_best_configurations(
            prices * rng.uniform(1, 1.0001, len(prices)), counts
        )
        usage_by_length = Counter(chain.from_iterable(candidates))
        for length, config in zip(lengths.tolist(), candidates):
            trial_weight = _TRIAL_SHARE * min(
                supply[piece] / usage_by_length[piece] for piece in config
            )
            solution[config] = max(solution.get(config, 0), trial_weight)
        solution = _update_weights(solution, prices, counts)
    return solution


def _allocate_configuration(
    config: Configuration, n_requested: int, counts: np.ndarray, plan: Counter
) -> int:
    """Add up to ``n_requested`` sequences to ``plan``, deduct their pieces from ``counts`` and return the number added."""
    required = Counter(config)
    n_allocated = min(
        n_requested,
        *(int(counts[length]) // n_pieces for length, n_pieces in required.items()),
    )
    if n_allocated:
        plan[config] += n_allocated
        counts[list(required)] -= n_allocated * np.array(list(required.values()))
    return n_allocated


def fill_best_fit(counts: np.ndarray, plan: Counter) -> Counter:
    """Pack the remaining pieces using best-fit decreasing, opening new sequences as needed."""
    capacity = len(counts) - 1
    by_free_space = defaultdict(list)
    for config, n_sequences in plan.items():
        by_free_space[capacity - sum(config)].append((config, n_sequences))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space = next(
                (
                    space
                    for space in range(length, capacity)
                    if by_free_space.get(space)
                ),
                capacity,
            )
            n_new = max(remaining // (capacity // length), 1)
            config, n_sequences = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), n_new)
            )
            if n_sequences > remaining:
                by_free_space[free_space].append((config, n_sequences - remaining))
            by_free_space[free_space - length].append(
                ((*config, length), min(n_sequences, remaining))
            )
            remaining -= min(n_sequences, remaining)
    filled_plan = Counter()
    for config, n_sequences in chain.from_iterable(by_free_space.values()):
        filled_plan[tuple(sorted(config, reverse=True))] += n_sequences
    return filled_plan


def plan_packing(histogram: np.ndarray) -> Counter:
    """Return the number of sequences per configuration, such that every piece is assigned exactly once.

    The LP is initialised from a best-fit packing. Its solution is rounded down, the entries with the
    largest fractional parts are rounded up, and it is solved again for the remaining pieces. Any pieces
    still unassigned fall back to best-fit packing.
    """
    counts = histogram.astype(np.int64)
    plan = Counter()
    capacity = len(counts) - 1
    _allocate_configuration((capacity,), int(counts[capacity]), counts, plan)
    solution, prices, n_rounds = (
        dict(fill_best_fit(counts, Counter())),
        np.linspace(0, 1, len(counts)),
        _FIRST_PRICINGS,
    )
    while counts.any():
        solution = solve_lp_relaxation(solution, prices, counts, n_rounds)
        target = _FRACTION_FIXED_PER_SOLUTION * sum(solution.values())
        n_fixed = sum(
            _allocate_configuration(config, int(solution[config]), counts, plan)
            for config in sorted(solution, reverse=True)
            if solution[config] >= 1
        )
        for config in sorted(solution, key=lambda config: -(solution[config] % 1)):
            if n_fixed >= target:
                break
            n_fixed += _allocate_configuration(config, 1, counts, plan)
        if not n_fixed:
            break
        remaining_lengths = set(np.flatnonzero(counts).tolist())
        solution = {
            config: weight % 1 + 1e-9
            for config, weight in solution.items()
            if remaining_lengths.issuperset(config)
        }
        n_rounds = _LATER_PRICINGS
    return fill_best_fit(counts, plan)
