"""Cluster documents (tax IDs) by shared accounts to find duplicate identities and fraud rings."""

from pyspark.sql import DataFrame

from creditweir.functions.evaluation import HAS_REAL_DOCUMENT
from creditweir.operators.components import connected_components
from creditweir.operators.grouping import aggregate
from creditweir.operators.joins import lookup_join
from creditweir.sources.scratch import Scratch, materialize


def build_identity_clusters(staging: DataFrame) -> DataFrame:
    """Return each document's cluster ID and cluster size, linking documents by shared accounts.

    The cluster ID is the minimum ``document`` in the cluster.
    """
    document_accounts = (
        staging.filter(HAS_REAL_DOCUMENT)
        .selectExpr("document", "nullif(borrower_id, '') AS account")
        .distinct()
    )
    with Scratch(staging.sparkSession) as scratch:
        members = materialize(
            _assign_cluster_ids(scratch.materialize(document_accounts), scratch)
        )
    cluster_sizes = aggregate(
        members,
        ["cluster_id"],
        cluster_documents="count(*)",
        cluster_accounts="sum(accounts)",
    )
    return lookup_join(members.drop("accounts"), cluster_sizes, ["cluster_id"])


def _assign_cluster_ids(document_accounts: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each document a ``cluster_id``, counting each account under its minimum document."""
    with_account = document_accounts.filter("account IS NOT NULL")
    accounts = aggregate(
        with_account, ["account"], first_holder="min(document)", holders="count(*)"
    )
    # An edge from each holder to the first holder connects them all without generating every pair.
    edges = lookup_join(with_account, accounts.filter("holders > 1"), ["account"])
    components = connected_components(edges.select("document", "first_holder"), scratch)

    first_holders = accounts.selectExpr("first_holder AS document", "1 AS accounts")
    account_counts = aggregate(
        first_holders.union(document_accounts.selectExpr("document", "0")),
        ["document"],
        accounts="sum(accounts)",
    )
    return account_counts.join(
        components.toDF("document", "root"), "document", "left"
    ).selectExpr("document", "coalesce(root, document) AS cluster_id", "accounts")
