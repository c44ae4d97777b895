"""The array work that tasks do for trees, against following every row by itself."""

import numpy as np
import pytest

from larder.ml import gini, voting
from larder.ml.gini import LEAF, Sample, Sapling, Tree, TreeSettings, WordPack
from larder.ml.packing import N_NUMBERS, Pack

N_BINS = 16
COLUMNS = np.append(np.arange(N_NUMBERS), np.repeat(N_NUMBERS + np.arange(9), 3))


def make_random_pack(run_sizes: list[int]) -> Pack:
    random = np.random.default_rng(1)
    n_rows = sum(run_sizes)
    slots = N_NUMBERS + 3 * np.arange(9) + random.integers(0, 3, (len(run_sizes), 9))
    return Pack(
        random.integers(0, N_BINS, (N_NUMBERS, n_rows), np.uint8),
        random.integers(0, 2**64, n_rows, np.uint64),
        np.cumsum([0, *run_sizes[:-1]]),
        np.where(random.random(slots.shape) < 0.1, len(COLUMNS), slots).astype(
            np.int32
        ),
        (np.arange(len(run_sizes)) % 2).astype(np.int8),
    )


def expand_runs_to_rows(pack: Pack, values: np.ndarray) -> np.ndarray:
    return np.repeat(values, np.diff(pack.starts, append=pack.numbers.shape[1]), axis=0)


def grow_tree(pack: Pack, max_depth: int, seed: int = 0) -> Tree:
    settings = TreeSettings(COLUMNS, N_BINS, 6, max_depth, 1, True)
    words = WordPack(pack)
    sapling = Sapling.planted((seed,), settings)
    while len(sapling.open):
        counts = sapling.tally([Sample(words, sapling.seed, True)], settings)
        sapling = sapling.grown(sapling.next_level(counts, settings))
    return sapling.tree


def find_leaves(tree: Tree, pack: Pack) -> np.ndarray:
    found = []
    for bins, slots in zip(pack.numbers.T, expand_runs_to_rows(pack, pack.slots)):
        node = 0
        while (slot := tree.slot[node]) != LEAF:
            node = tree.left[node] + (
                bins[slot] > tree.cut[node] if slot < N_NUMBERS else slot in slots
            )
        found.append(node)
    return np.array(found)


@pytest.fixture(scope="module")
def pack() -> Pack:
    return make_random_pack([64, 63, 1, 65, 128, 200, *[1, 2, 7] * 150])


def test_a_sample_follows_long_runs_by_the_word():
    sample = Sample(WordPack(make_random_pack([6400, 3200])), (0,), bootstrap=False)
    assert len(sample.parts.word) == 150 and sample.sizes().tolist() == [6400, 3200]


def test_leaves_count_their_rows_wherever_runs_and_words_end(pack, monkeypatch):
    copies = gini._bootstrap_counts(pack.tickets, (0,))
    monkeypatch.setattr(gini, "_ROWS_AT_ONCE", 192)
    tree = grow_tree(pack, 30)
    counts = np.zeros_like(tree.counts)
    np.add.at(
        counts,
        (find_leaves(tree, pack), expand_runs_to_rows(pack, pack.labels)),
        copies,
    )
    assert len(counts) > 100
    np.testing.assert_array_equal(
        counts[tree.slot == LEAF], tree.counts[tree.slot == LEAF]
    )


def test_dealing_merging_and_slicing_keep_every_row(pack):
    def rows(each: Pack) -> list[list[int]]:
        fields = (
            each.tickets.view(np.int64),
            each.numbers.T,
            expand_runs_to_rows(each, each.slots),
            expand_runs_to_rows(each, each.labels),
        )
        return sorted(np.column_stack(fields).tolist())

    merged = Pack.joined([share for _, share in pack.dealt(7)]).merged()
    slices = list(merged.sliced(100))
    assert len(merged.starts) == len(
        np.unique(np.column_stack([pack.slots, pack.labels]), axis=0)
    )
    assert max(each.numbers.shape[1] for each in slices) <= 100
    assert rows(Pack.joined(slices)) == rows(pack)


@pytest.mark.parametrize("n_rows", [0, 1, 64, 2021])
def test_scoring_by_masks_finds_the_leaf_of_every_row(pack, n_rows, monkeypatch):
    monkeypatch.setattr(voting, "_TESTS_AT_ONCE", 4)
    trees = [
        grow_tree(pack, max_depth, seed)
        for seed, max_depth in enumerate([0, 1, 10, 12, 13, 30])
    ]
    counts = [tree.counts[find_leaves(tree, pack)] for tree in trees]
    expected = sum(each[:, 1] / each.sum(axis=1) for each in counts) / len(trees)
    bins = pack.numbers[:, :n_rows]
    slots = expand_runs_to_rows(pack, pack.slots)[:n_rows]
    np.testing.assert_array_equal(
        voting.mean_leaf_probability(
            bins, slots, **voting.compile_trees(trees, COLUMNS)
        ),
        expected[:n_rows],
    )


def test_a_growing_tree_travels_in_under_half_its_bytes_and_arrives_unchanged(pack):
    settings = TreeSettings(COLUMNS, N_BINS, 6, 30, 1, True)
    words = WordPack(pack)
    sapling = Sapling.planted((0,), settings)
    while len(sapling.open):
        counts = sapling.tally([Sample(words, sapling.seed, True)], settings)
        sapling = sapling.grown(sapling.next_level(counts, settings))
        plain = sapling.outline().plain()
        forms = sapling, Sapling(*plain), Sapling.from_plain(plain)
        held, sent, received = ([*form.tree[:3], form.drawn] for form in forms)
        assert 2 * sum(field.nbytes for field in sent) < sum(
            field.nbytes for field in held
        )
        for found, expected in zip(received, held):
            np.testing.assert_array_equal(found, expected, strict=True)


def test_scoring_stops_walking_rows_that_have_reached_their_leaves(pack):
    form = voting.compile_trees([grow_tree(pack, 30)], COLUMNS)
    n_walked = []

    class Counted(np.ndarray):
        def take(self, nodes):
            n_walked.append(len(nodes))
            return np.asarray(self).take(nodes)

    route = voting._CompiledTree._make(form["routes"][0])
    counted = route._replace(left=route.left.view(Counted))
    voting.mean_leaf_probability(
        pack.numbers, expand_runs_to_rows(pack, pack.slots), form["tests"], [counted]
    )
    assert 0 < sum(n_walked) < route.n_lower * pack.numbers.shape[1] / 2


@pytest.mark.parametrize("slot, expected", [(0, [1, 0, 2]), (N_NUMBERS + 1, [1, 2, 1])])
def test_one_look_up_moves_a_run_or_keeps_it_at_a_cut_through_it(slot, expected):
    pack = make_random_pack([2, 2, 2])
    pack.numbers[0], pack.slots[:, 0] = [0, 7, 7, 8, 8, 15], N_NUMBERS + np.arange(3)
    tree = Tree(*np.array([[slot, LEAF, LEAF], [7, 0, 0], [1, 1, 2]], np.int32), None)
    branches = gini.Branches(tree, COLUMNS)
    ends = WordPack(pack).ends
    firsts = np.arange(3) * ends.shape[2]
    nodes = branches.step(np.zeros(3, np.intp), ends, firsts)
    assert nodes.tolist() == branches.step(nodes, ends, firsts).tolist() == expected


@pytest.mark.parametrize("last_slot, n_bytes", [(254, 1), (255, 2), (70_000, 4)])
def test_runs_are_steered_by_integers_no_wider_than_their_slots_need(
    last_slot, n_bytes
):
    pack = make_random_pack([2, 2, 2])
    pack.slots[:, 0] = [N_NUMBERS, last_slot - 1, last_slot]
    tree = Tree(
        *np.array([[last_slot - 1, LEAF, LEAF], [0, 0, 0], [1, 1, 2]], np.int32), None
    )
    branches = gini.Branches(tree, np.minimum(np.arange(last_slot), N_NUMBERS))
    ends = WordPack(pack).ends
    assert ends.itemsize == n_bytes
    assert branches.step(
        np.zeros(3, np.intp), ends, np.arange(3) * ends.shape[2]
    ).tolist() == [1, 2, 1]
