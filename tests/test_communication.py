"""Communication between cell types, on small networks made up for the test and worked out by hand."""

from __future__ import annotations

import numpy as np
import pytest

from cellforge.operators import communication


@pytest.mark.parametrize("n", [1, 2, 7, 1000])
def test_shuffling_keeps_every_place_once(n):
    orders = [communication.shuffled(np.arange(n), n, key) for key in range(300)]
    assert all(sorted(order) == list(range(n)) for order in orders)
    if n == 7:
        often = np.bincount([7 * i + int(x) for order in orders for i, x in enumerate(order)], minlength=49)
        assert often.min() > 20 and often.max() < 70


def test_permuted_trimeans_equal_plain_ones(spark):
    rng = np.random.default_rng(3)
    dense = rng.choice([0, 0, 0.5, 1.5, 2.0, 3.0], (60, 4))
    groups = ["A"] * 33 + ["B"] * 1 + ["C"] * 26
    values = spark.createDataFrame([(f"c{i:02d}", g, float(v)) for i, row in enumerate(dense) for g, v in enumerate(row)], "cell_id string, gene_key long, value double")
    cells = spark.createDataFrame([(f"c{i:02d}", g) for i, g in enumerate(groups)], "cell_id string, group string")
    genes = spark.createDataFrame([(g,) for g in range(4)], "gene_key long")
    found = {(r["perm"], r["group"], r["gene_key"]): r["trimean"] for r in communication.permuted_trimeans(values, cells, genes, 5).collect()}
    for p in range(5):
        label = np.array(groups)[communication.shuffled(np.arange(60), 60, p)]
        for name in "ABC":
            q = np.quantile(dense[label == name], [0.25, 0.5, 0.75], axis=0)
            for g, expected in enumerate((q[0] + 2 * q[1] + q[2]) / 4):
                assert found[p + 1, name, g] == pytest.approx(expected)


@pytest.fixture(scope="module")
def study(spark):
    """12 cells of type S express the ligand, 12 of type T both receptor parts, 12 of type U one part; V has 4 cells."""
    kinds = {"S": 12, "T": 12, "U": 12, "V": 4}
    levels = {"S": {1: 2.0}, "T": {2: 1.0, 3: 4.0}, "U": {2: 3.0}, "V": {1: 9.0, 2: 9.0, 3: 9.0}}
    cells = [(f"{k}{i:02d}", k) for k, n in kinds.items() for i in range(n)]
    values = [(c, g, v) for c, k in cells for g, v in levels[k].items()]
    lr = [("L_R1", "P", "Lig", "Ra_Rb", "Secreted Signaling"), ("L_R2", "P", "Lig", "Ra", "Secreted Signaling"), ("L_R2", "Q", "Lig", "Ra", "Secreted Signaling"),
          ("none", "P", "Other", "Absent", "Secreted Signaling"), ("L_R1", "P", "Lig", "Ra_Rb", "Secreted Signaling")]
    return (
        spark.createDataFrame(values, "cell_id string, gene_key long, value double"),
        spark.createDataFrame(cells, "cell_id string, group string"),
        spark.createDataFrame(lr, "interaction_name string, pathway_name string, ligand string, receptor string, annotation string"),
        spark.createDataFrame([(1, "Lig"), (2, "Ra"), (3, "Rb"), (4, "Other")], "gene_key long, gene_symbol string"),
    )


def test_tables_of_a_network(spark):
    links = spark.createDataFrame(
        [("A", "B", "i", "P", 0.5, 0.0), ("A", "B", "j", "P", 0.5, 0.01), ("B", "C", "i", "P", 1.0, 0.0), ("A", "C", "k", "Q", 0.2, 0.04), ("C", "A", "k", "Q", 0.9, 0.05), ("B", "A", "i", "P", 0.0, 0.0)],
        "source string, target string, interaction_name string, pathway_name string, prob double, pval double",
    )
    significant = communication.significant_links(links)
    assert significant.count() == 4
    assert {tuple(r) for r in communication.aggregate_network(significant).collect()} == {
        ("all", "*", "A", "B", 2, 1.0), ("all", "*", "B", "C", 1, 1.0), ("all", "*", "A", "C", 1, 0.2),
        ("pathway", "P", "A", "B", 2, 1.0), ("pathway", "P", "B", "C", 1, 1.0), ("pathway", "Q", "A", "C", 1, 0.2),
    }
    roles = {r["group"]: r for r in communication.pathway_roles(significant).where("pathway_name = 'P'").collect()}
    assert [(roles[g]["outgoing"], roles[g]["incoming"], roles[g]["betweenness"]) for g in "ABC"] == [(1, 0, 0), (1, 1, 1), (0, 1, 0)]
    # resistances: 1 between neighbours, 2 between the ends of the path
    assert [roles[g]["information_flow"] for g in "ABC"] == pytest.approx([1.0, 1.5, 1.0])
    assert [roles[g]["information_flow_scaled"] for g in "ABC"] == pytest.approx([2 / 3, 1, 2 / 3])
    share = {(r["pathway_name"], r["interaction_name"]): r["share"] for r in communication.lr_contribution(significant).collect()}
    assert share == {("P", "i"): 0.75, ("P", "j"): 0.25, ("Q", "k"): 1.0}


def test_parts_that_no_link_joins_are_apart():
    found = communication.information_centrality(list("ABCDE"), ["A", "C"], ["B", "D"], [2.0, 1.0])
    assert found == pytest.approx([4.0, 4.0, 2.0, 2.0, 0.0])
