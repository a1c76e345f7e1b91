"""Tests for graph algorithms, using graphs with known or directly computable results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest import mock

import numpy as np
import pytest

from ledgerflow.graph.communities import find_communities, resolve_partner_chains
from ledgerflow.graph.cycles import find_three_account_cycles
from ledgerflow.graph.flow_rank import compute_flow_ranks
from ledgerflow.graph.rings import find_rings
from ledgerflow.graph.tracing import trace_stolen_funds
from ledgerflow.queries.network import FRAUD_FUND_TRACING_SQL
from ledgerflow.queries.sql import VALID_TRANSACTIONS
from ledgerflow.sources.dataset import transactions
from ledgerflow.sources.tables import BatchTable
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.rows import create_dataframe, assign_txn_ids, txn


def transfer(payer: object, payee: object, **overrides: object) -> dict:
    return txn(nameOrig=f"C{payer}", nameDest=f"C{payee}", **overrides)


def compute_exact_page_rank(edges: list[tuple[str, str, float]]) -> dict[str, float]:
    accounts = sorted({name for edge in edges for name in edge[:2]})
    size = len(accounts)
    weights = np.zeros((size, size))
    for payer, payee, amount in edges:
        weights[accounts.index(payee), accounts.index(payer)] += amount
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(size) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            accounts,
            np.linalg.solve(coefficients, np.full(size, 0.15 / size)),
            strict=True,
        )
    )


def test_long_chain_forms_single_ring(spark):
    account_ids = random.Random(3).sample(range(1000, 1300), 300)
    rows = [
        transfer(a, b, isFraud=1)
        for a, b in [*pairwise(account_ids), (1, 1), (2, 3), (3, 2)]
    ]
    rings_df = find_rings(
        create_dataframe(spark, assign_txn_ids([*rows, transfer(1, 2)]))
    )
    expected = [(f"C{account_id}", "C1000", 300, 299) for account_id in account_ids]
    assert_same_rows(
        rings_df,
        [*expected, ("C1", "C1", 1, 1), ("C2", "C2", 2, 2), ("C3", "C2", 2, 2)],
    )


def test_taint_propagates_only_forward_in_time_from_fraud(spark):
    rows = [
        transfer(0, 1, step=5, isFraud=1),
        transfer(1, 9, step=4),
        transfer(1, 2, step=5),
        transfer(2, 3, step=6),
        transfer(0, 3, step=20, isFraud=1),
        transfer(3, 4, step=7),
        transfer(7, 8, step=9),
        transfer(8, 7, step=9),
    ]
    assert_same_rows(
        trace_stolen_funds(create_dataframe(spark, assign_txn_ids(rows))),
        [
            ("C1", 5, 1, True),
            ("C2", 5, 1, False),
            ("C3", 6, 2, True),
            ("C4", 7, 1, False),
        ],
    )


def test_long_mule_chain_is_traced_in_few_passes_until_step_decreases(spark):
    rows = [
        transfer(n, n + 1, step=n // 2 % 150, isFraud=int(n == 0)) for n in range(400)
    ]
    with mock.patch.object(
        BatchTable, "write_batch", autospec=True, side_effect=BatchTable.write_batch
    ) as write_batch_spy:
        traced_df = trace_stolen_funds(
            create_dataframe(spark, assign_txn_ids(rows)), plain_passes=0
        )
    assert_same_rows(traced_df, [(f"C{n + 1}", n // 2, 1, n == 0) for n in range(300)])
    assert write_batch_spy.call_count < 15


@pytest.mark.parametrize("side_hops", [1, 3])
def test_later_side_branches_do_not_slow_chain_tracing(spark, side_hops):
    rows = [transfer(n, n + 1, step=n, isFraud=int(n == 0)) for n in range(400)]
    for mule in range(1, 400):
        branch = [mule, *(f"{mule}-{hop}" for hop in range(side_hops))]
        rows += [transfer(a, b, step=mule + 5) for a, b in pairwise(branch)]
    with mock.patch.object(
        BatchTable, "write_batch", autospec=True, side_effect=BatchTable.write_batch
    ) as write_batch_spy:
        traced_df = trace_stolen_funds(create_dataframe(spark, assign_txn_ids(rows)))
    assert_same_rows(
        traced_df, [(row["nameDest"], row["step"], 1, row["isFraud"]) for row in rows]
    )
    assert write_batch_spy.call_count < 30


def test_long_partner_chain_resolves_to_root(spark, tmp_path):
    partners_df = spark.range(40).selectExpr(
        "id AS node", "if(id = 39, id, abs(id - 1)) AS partner"
    )
    assert_same_rows(
        resolve_partner_chains(partners_df, str(tmp_path)),
        [(n, n // 39 * 39) for n in range(40)],
    )


def test_tracing_with_shortcuts_matches_reference_sql(spark, awkward_dir):
    traced_df = trace_stolen_funds(transactions(spark, awkward_dir), plain_passes=0)
    assert_matches_sql(traced_df, awkward_dir, FRAUD_FUND_TRACING_SQL)


def test_cycles_through_hub_are_found_once_per_direction(spark):
    hub_edges = [transfer(n, "hub") for n in range(500)] + [
        transfer("hub", n) for n in range(500)
    ]
    peer_edges = [
        transfer(1, 2, amount=3),
        transfer(1, 2, amount=4),
        transfer(2, 1),
        transfer(4, 3),
    ]
    assert_same_rows(
        find_three_account_cycles(
            create_dataframe(spark, assign_txn_ids(hub_edges + peer_edges))
        ),
        [
            ("C1", "C2", "Chub", 7.0),
            ("C1", "Chub", "C2", 10.0),
            ("C3", "Chub", "C4", 10.0),
        ],
    )


def test_ranks_match_exact_page_rank(spark, awkward_dir):
    edges = fetch_sql_rows(
        awkward_dir,
        f"""SELECT nameOrig, nameDest, amount FROM {VALID_TRANSACTIONS}
        WHERE isfinite(amount) AND amount > 0 AND nameOrig <> nameDest""",
    )
    ranks_df = compute_flow_ranks(transactions(spark, awkward_dir), edges_per_shard=10)
    assert dict(ranks_df.collect()) == pytest.approx(
        compute_exact_page_rank(edges), rel=1e-6
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [(1, 2)],
        [
            (1, 2),
            (2, 1),
            (3, 4),
            (4, 5),
            (5, 3),
            (20, 1),
            (20, 3),
            *pairwise(range(6, 21)),
        ],
    ],
    ids=["one payment", "a chain into closed circles"],
)
def test_ranks_converge_on_degenerate_graphs(spark, pairs):
    ranks_df = compute_flow_ranks(
        create_dataframe(spark, assign_txn_ids(transfer(a, b) for a, b in pairs))
    )
    expected = compute_exact_page_rank([(f"C{a}", f"C{b}", 10) for a, b in pairs])
    assert dict(ranks_df.collect()) == pytest.approx(expected, rel=1e-6)


def test_cliques_form_separate_communities(spark):
    rows = [transfer(a, b, isFraud=1) for a, b in combinations(range(5), 2)] * 2
    rows += [transfer(a, b) for a, b in combinations(range(5, 10), 2)] * 2
    rows += [transfer(4, 5), transfer("self", "self"), txn(nameDest=None)]
    first_community = ("C0", 5, 21, 20 / 21, 20 / 21)
    second_community = ("C5", 5, 21, 20 / 21, 0.0)
    assert_same_rows(
        find_communities(create_dataframe(spark, assign_txn_ids(rows))),
        [
            (f"C{n}", *(first_community if n < 5 else second_community))
            for n in range(10)
        ],
    )


def test_communities_have_high_modularity_and_correct_metrics(spark, medium_dir):
    communities_df = find_communities(transactions(spark, medium_dir))
    members = {row.account: row for row in communities_df.collect()}
    transfers = fetch_sql_rows(
        medium_dir,
        f"""SELECT nameOrig, nameDest, isFraud FROM {VALID_TRANSACTIONS}
        WHERE type = 'TRANSFER' AND nameOrig <> nameDest""",
    )
    degrees = Counter()
    internal_edges = Counter()
    fraud_labels = defaultdict(list)
    for payer, payee, is_fraud in transfers:
        community_ids = [members[payer].community_id, members[payee].community_id]
        degrees.update(community_ids)
        internal_edges[community_ids[0]] += community_ids[0] == community_ids[1]
        for community_id in set(community_ids):
            fraud_labels[community_id].append(is_fraud)

    num_edges = len(transfers)
    assert (
        sum(
            internal_edges[c] / num_edges - (degrees[c] / 2 / num_edges) ** 2
            for c in degrees
        )
        > 0.8
    )
    for row in members.values():
        labels = fraud_labels[row.community_id]
        internal_share = internal_edges[row.community_id] / len(labels)
        assert row[3:] == pytest.approx((len(labels), internal_share, np.mean(labels)))
