"""Identity resolution and referral graph analytics for volunteers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from musterbook.functions.text import normalize
from musterbook.operators import graph
from musterbook.operators.rows import with_columns_evaluated_once
from musterbook.operators.skew import skew_join
from musterbook.schemas import PERSON_KEY
from musterbook.scratch import checkpoint

MIN_PHONE_DIGITS = 7


def resolve_identities(signups_with_address: DataFrame) -> DataFrame:
    """Group person records that refer to the same individual using connected components.

    Signups match when their first and last names are equal, ignoring case and surrounding
    whitespace, and they share an email address or phone number. Matches are transitive. Each
    identity's id is its lowest ``src_ord``.
    """
    phone_digits_sql = "regexp_replace(phone, '[^0-9]', '')"
    contacts = checkpoint(
        signups_with_address.groupBy(
            *PERSON_KEY, "address", expr(f"{phone_digits_sql} AS digits")
        ).agg(F.min("src_ord").alias("node"))
    )
    has_full_name = "given IS NOT NULL AND family IS NOT NULL"
    has_valid_phone = f"length(digits) >= {MIN_PHONE_DIGITS} AND digits RLIKE '[1-9]'"
    match_keys = checkpoint(
        contacts.withColumns(
            {"given": normalize("first_name"), "family": normalize("last_name")}
        )
        .selectExpr(
            "node",
            f"""explode(array(
                array('person', {", ".join(PERSON_KEY)}),
                IF({has_full_name} AND address IS NOT NULL, array('mail', given, family, address), NULL),
                IF({has_full_name} AND {has_valid_phone}, array('phone', given, family, digits), NULL)
            )) AS trait""",
        )
        .filter("trait IS NOT NULL")
    )
    # Link each node to the lowest node with the same match key to avoid generating all pairs.
    hubs = (
        match_keys.groupBy("trait")
        .agg(F.min("node").alias("neighbor"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = graph.connected_components(skew_join(match_keys, hubs, ["trait"]))

    persons = checkpoint(
        contacts.groupBy(*PERSON_KEY)
        .agg(F.min("node").alias("node"))
        .join(components, "node", "left")
        .selectExpr(*PERSON_KEY, "coalesce(component, node) AS identity_ord")
    )
    identity_sizes = persons.groupBy("identity_ord").agg(
        count("*").alias("identity_persons")
    )
    return skew_join(persons, identity_sizes, ["identity_ord"]).select(
        *PERSON_KEY, "identity_ord", "identity_persons"
    )


def resolve_recruiter_chains(signups_with_address: DataFrame) -> DataFrame:
    """Return each address's first recruiter and the ``root`` and ``depth`` of its referral chain.

    ``root`` and ``depth`` are null if the chain leads to a cycle.
    """
    first_recruiter_sql = "min_by(recruiter, IF(recruiter != address, src_ord, NULL))"
    first_recruiters = checkpoint(
        _get_referrals(signups_with_address)
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(expr(f"{first_recruiter_sql} AS recruiter"))
    )
    edges = first_recruiters.dropna().selectExpr(
        "address AS node", "recruiter AS parent"
    )
    roots = graph.find_roots(edges).withColumnRenamed("node", "address")
    return first_recruiters.join(roots, "address", "left").selectExpr(
        "address",
        "recruiter",
        "IF(recruiter IS NULL, address, root) AS root",
        "CAST(IF(recruiter IS NULL, 0, depth) AS int) AS depth",
    )


def compute_recruiter_pagerank(signups_with_address: DataFrame) -> DataFrame:
    """Compute PageRank over volunteer-to-recruiter edges and count direct ``recruits``."""
    referrals = checkpoint(
        _get_referrals(signups_with_address).select("address", "recruiter").distinct()
    )
    edges = referrals.filter("address != recruiter").toDF("source", "target")
    endpoints_sql = (
        "stack(2, address, false, recruiter, address != recruiter) AS (node, recruited)"
    )
    nodes = checkpoint(
        referrals.selectExpr(endpoints_sql)
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(count_if("recruited").alias("recruits"))
    )
    return nodes.join(graph.page_rank(nodes, edges), "node").selectExpr(
        "node AS address", "recruits", "rank AS influence"
    )


def _get_referrals(signups_with_address: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        signups_with_address, {"recruiter": normalize("requester")}
    )
