"""Tests for account hierarchies and shared-address clusters on graphs that need many iterations."""

import random
from collections import Counter, defaultdict

from hitmeter.plans import usage, usage_sql
from hitmeter.sources.tables import API_ACCOUNTS, REQUEST_LOG
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_log_row,
    read_deduplicated_requests,
    write_tables,
)


def flood_fill_clusters(data_dir):
    hits = Counter()
    addresses_by_client = defaultdict(set)
    clients_by_address = defaultdict(set)
    for row in read_deduplicated_requests(data_dir):
        if row.client:
            hits[row.client] += row.hits or 0
            if row.source_addr is not None:
                addresses_by_client[row.client].add(row.source_addr)
                clients_by_address[row.source_addr].add(row.client)
    rows, unvisited = [], set(hits)
    while unvisited:
        cluster = [unvisited.pop()]
        for client in cluster:
            for address in addresses_by_client[client]:
                cluster += clients_by_address[address] & unvisited
                unvisited -= clients_by_address[address]
        summary = min(cluster), len(cluster), sum(hits[client] for client in cluster)
        rows += [(client, *summary) for client in cluster]
    return Counter(rows)


def make_shuffled_names(prefix, count):
    return [f"{prefix}{n}" for n in random.Random(count).sample(range(count), count)]


def test_clusters_match_flood_fill(spark, data_dir):
    assert to_multiset(
        usage.linked_client_clusters(spark, data_dir)
    ) == flood_fill_clusters(data_dir)


def test_clusters_handle_long_chains_and_high_degree_addresses(spark, tmp_path):
    edges = [
        (c, f"link-{n + k}")
        for n, c in enumerate(make_shuffled_names("c", 300))
        for k in (0, 1)
    ]
    edges += [(client, "gateway") for client in make_shuffled_names("g", 2_000)]
    edges += [
        ("\U0001f600", ""),
        ("～", ""),
        ("loner", None),
        ("", "link-0"),
        ("", "gateway"),
    ]
    log_rows = [
        make_log_row(n, 0, client=client, address=address)
        for n, (client, address) in enumerate(edges)
    ]
    input_dir = write_tables(tmp_path, {REQUEST_LOG: log_rows})
    clusters = to_multiset(usage.linked_client_clusters(spark, input_dir))
    assert clusters == flood_fill_clusters(input_dir)
    assert {row[1:3] for row in clusters} == {
        ("c0", 300),
        ("g0", 2_000),
        ("～", 2),
        ("loner", 1),
    }


def test_account_tree_usage_handles_deep_hierarchies_and_cycles(spark, tmp_path):
    chain = make_shuffled_names("chain", 130)
    parents = dict(zip(chain, [*chain[1:], "closed"]))
    parents.update(dict.fromkeys(make_shuffled_names("child", 500), chain[40]))
    for length in (1, 2, 3, 4, 64, 77):
        cycle = make_shuffled_names(f"loop{length}-", length)
        tail = make_shuffled_names(f"a{length}-", 9)
        parents.update(zip(cycle + tail, [*cycle[1:], cycle[0], *tail[1:], cycle[0]]))
    accounts = [(client, "free", parent) for client, parent in parents.items()]
    log_rows = [
        make_log_row(n, 0, 2**52 + n, client)
        for n, client in enumerate(parents)
        if n % 3
    ]
    input_dir = write_tables(tmp_path, {API_ACCOUNTS: accounts, REQUEST_LOG: log_rows})
    assert_matches_sql(
        usage.account_tree_usage(spark, input_dir),
        input_dir,
        usage_sql.ACCOUNT_TREE_USAGE_SQL,
    )
