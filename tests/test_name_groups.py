"""Test fuzzy name grouping against a brute-force pairwise comparison."""

import random
from collections import defaultdict

from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_rows_equal,
    connect_duckdb,
    sale,
    write_data_folder,
)
from tillroll.operators.customers.queries import customer_name_groups

NAMES_SQL = """
SELECT customer_name AS name, count(*) AS sales, sum(total_cost) AS revenue,
       regexp_replace(trim(lower(nfc_normalize(customer_name)), ' '), ' +', ' ', 'g') AS form
FROM pos_transactions
GROUP BY customer_name
"""


def names_match(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) < 8 or len(longer) - len(shorter) > 1:
        return a == b
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_name_groups(data_dir: str) -> list[tuple]:
    names = connect_duckdb(data_dir).sql(NAMES_SQL).fetchall()
    labels = list(range(len(names)))
    for i, (*_, normalized_name) in enumerate(names):
        matched_labels = {
            labels[j] for j in range(i) if names_match(normalized_name, names[j][3])
        }
        labels = [i if label in matched_labels else label for label in labels]
    groups = defaultdict(list)
    for label, (name, sale_count, revenue, _) in zip(labels, names):
        groups[label].append((-sale_count, name, revenue))
    return [
        (
            name,
            min(group)[1],
            len(group),
            -sum(m[0] for m in group),
            sum(m[2] for m in group),
        )
        for group in groups.values()
        for _, name, _ in group
    ]


def test_name_groups_match_brute_force_on_sample_data(spark, data_dir):
    assert_rows_equal(
        customer_name_groups(spark, data_dir), expected_name_groups(data_dir)
    )


def test_name_groups_handle_transitive_matches_short_names_and_unicode(
    spark, settings, tmp_path
):
    settings(CLUSTER_LIKE_CONF)
    rng = random.Random(5)
    names = [
        "",
        "  ",
        "Ann Lee",
        " ANN  lee ",
        "Ann Lea",
        "Ann Leek",
        "Ann Leeks",
        "Ann Lekes",
    ]
    names += [
        "Zoë",
        "Zoë",
        "Guest 😀😀",
        "Guest 😀x",
        "Guest 😀",
        "x" * 400,
        "x" * 399 + "y",
    ]
    names += ["".join(rng.choices("ab", k=rng.randint(7, 11))) for _ in range(150)]
    sales = [sale(customer_name=name) for name in names + rng.choices(names, k=60)]
    folder = write_data_folder(tmp_path, sales)
    assert_rows_equal(customer_name_groups(spark, folder), expected_name_groups(folder))
