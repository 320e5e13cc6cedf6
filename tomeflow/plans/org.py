"""Org chart and mentorship reports.

Employees point to their manager and authors to their mentor. Paths are made
from the chains of ancestors, and team totals from sums that move up the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.hierarchy import ancestor_chains, descendants, subtree_totals
from ..sources.tables import read_table

#: Author whose mentees are listed when no root is given.
DEFAULT_MENTOR_ROOT = 1


def org_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee reachable from a root with its depth and ``root > ... > self`` name path.

    Chains ending at a missing manager or in a cycle are left out; a NULL
    name anywhere on the path makes the path NULL.
    """
    employees = read_table(spark, folder, "employees")
    chains = ancestor_chains(employees, "employee_id", "manager_id", carry=("full_name",))
    rooted = chains.filter(F.col("chain_end") == "root")
    names = F.concat(F.reverse(F.transform("chain", lambda e: e["full_name"])), F.array(F.col("full_name")))
    path = F.when(F.exists(names, lambda n: n.isNull()), F.lit(None).cast("string")).otherwise(
        F.array_join(names, " > ")
    )
    return rooted.join(employees.select(F.col("employee_id").alias("id"), "full_name"), "id").select(
        F.col("id").alias("employee_id"), F.size("chain").cast("int").alias("depth"), path.alias("path")
    )


ORG_PATHS_SQL = """
WITH RECURSIVE p(employee_id, depth, path, has_null) AS (
  SELECT employee_id, 0, full_name, full_name IS NULL FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, p.depth + 1, p.path || ' > ' || e.full_name, p.has_null OR e.full_name IS NULL
  FROM employees e JOIN p ON e.manager_id = p.employee_id
)
SELECT employee_id, CAST(depth AS INTEGER) AS depth, CASE WHEN has_null THEN NULL ELSE path END AS path FROM p
"""


def team_salary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reports (direct and indirect, each once) and their total salary per manager.

    Members of a management cycle count each other once and never themselves.
    """
    totals = subtree_totals(read_table(spark, folder, "employees"), "employee_id", "manager_id", ["salary"])
    return totals.select(F.col("id").alias("employee_id"), F.col("people").alias("team_size"), F.col("salary").alias("team_salary"))


def org_report(spark: SparkSession, folder: str) -> DataFrame:
    """Org paths beside team salary totals; employees without reports get NULL."""
    totals = team_salary_totals(spark, folder).select("employee_id", "team_salary")
    return org_paths(spark, folder).join(totals, "employee_id", "left").select("employee_id", "depth", "path", "team_salary")


ORG_REPORT_SQL = """
WITH RECURSIVE p(employee_id, depth, path, has_null) AS (
  SELECT employee_id, 0, full_name, full_name IS NULL FROM employees WHERE manager_id IS NULL
  UNION ALL
  SELECT e.employee_id, p.depth + 1, p.path || ' > ' || e.full_name, p.has_null OR e.full_name IS NULL
  FROM employees e JOIN p ON e.manager_id = p.employee_id
),
-- Walk upward from every employee; stop when a node repeats (cycles).
up(id, anc, visited) AS (
  SELECT e.employee_id, e.manager_id, [e.employee_id]
  FROM employees e JOIN employees m ON m.employee_id = e.manager_id
  UNION ALL
  SELECT up.id, m.manager_id, list_append(up.visited, up.anc)
  FROM up JOIN employees m ON m.employee_id = up.anc
  JOIN employees mm ON mm.employee_id = m.manager_id
  WHERE NOT list_contains(up.visited, m.manager_id) AND NOT list_contains(list_append(up.visited, up.anc), m.manager_id)
),
t AS (
  SELECT anc AS employee_id, CAST(sum(e.salary) AS DECIMAL(38,2)) AS team_salary
  FROM (SELECT DISTINCT id, anc FROM up WHERE anc <> id) u JOIN employees e ON e.employee_id = u.id GROUP BY 1
)
SELECT p.employee_id, CAST(p.depth AS INTEGER) AS depth, CASE WHEN has_null THEN NULL ELSE path END AS path,
       t.team_salary
FROM p LEFT JOIN t USING (employee_id)
"""

TEAM_SALARY_TOTALS_SQL = """
WITH RECURSIVE up(id, anc, visited) AS (
  SELECT e.employee_id, e.manager_id, [e.employee_id]
  FROM employees e JOIN employees m ON m.employee_id = e.manager_id
  UNION ALL
  SELECT up.id, m.manager_id, list_append(up.visited, up.anc)
  FROM up JOIN employees m ON m.employee_id = up.anc
  JOIN employees mm ON mm.employee_id = m.manager_id
  WHERE NOT list_contains(up.visited, m.manager_id) AND NOT list_contains(list_append(up.visited, up.anc), m.manager_id)
)
SELECT anc AS employee_id, count(*) AS team_size, CAST(sum(e.salary) AS DECIMAL(38,2)) AS team_salary
FROM (SELECT DISTINCT id, anc FROM up WHERE anc <> id) u JOIN employees e ON e.employee_id = u.id GROUP BY 1
"""


def mentees_of_author(spark: SparkSession, folder: str, root: int = DEFAULT_MENTOR_ROOT) -> DataFrame:
    """Authors mentored directly or indirectly by ``root`` with their link distance."""
    authors = read_table(spark, folder, "authors")
    below = descendants(authors, "author_id", "mentor_id", root)
    return below.join(authors.select(F.col("author_id").alias("id"), "author_name"), "id").select(
        F.col("id").alias("author_id"), "author_name", "depth"
    )


MENTEES_OF_AUTHOR_SQL = """
WITH RECURSIVE d(author_id, depth) AS (
  SELECT author_id, 1 FROM authors WHERE mentor_id = 1
  UNION
  SELECT a.author_id, d.depth + 1 FROM authors a JOIN d ON a.mentor_id = d.author_id WHERE d.depth < 10000
    AND a.author_id <> 1
)
SELECT a.author_id, a.author_name, CAST(min(d.depth) AS INTEGER) AS depth
FROM d JOIN authors a USING (author_id) GROUP BY 1, 2
"""


def authors_without_books(spark: SparkSession, folder: str) -> DataFrame:
    """Authors whose id appears in no book (``NOT EXISTS`` as an anti join)."""
    authors = read_table(spark, folder, "authors").select("author_id", "author_name")
    books = read_table(spark, folder, "books").select("author_id")
    return authors.join(books, "author_id", "left_anti")


AUTHORS_WITHOUT_BOOKS_SQL = """
SELECT a.author_id, a.author_name FROM authors a
WHERE NOT EXISTS (SELECT 1 FROM books b WHERE b.author_id = a.author_id)
"""
