"""Reference DuckDB queries over the dataset's tables, used to verify plan results in tests.

The queries use naive logic, such as joining every conversion to all its touches, and share no
code with the Spark plans. A file can declare dependencies in a ``-- uses:`` line, or inline another
file's full query with ``@query(name)`` to run it against different tables.
"""

import re
from importlib.resources import files

_SQL_DIR = files("touchledger.plans") / "sql"

# In the SQL files, ``@name(column)`` expands to the named macro with {0} replaced by the column.
_SQL_MACROS = {
    "field": """CASE WHEN {0} NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN {0} END""",
    "number": r"""CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND abs(TRY_CAST({0} AS DOUBLE)) < 1e15 THEN TRY_CAST(trim({0}) AS DECIMAL(38, 18)) END""",
    "day": r"""CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d-\d\d')
        THEN TRY_CAST({0} AS DATE) END""",
    "time": r"""CASE WHEN regexp_full_match(
        {0}, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
        THEN TRY_CAST({0} AS TIMESTAMP) END""",
    "folded": r"lower(regexp_replace({0}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))",
}


def build_query(name: str) -> str:
    """Build the query for the named SQL file, with dependencies as CTEs and macros expanded."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    query = f"WITH {ctes}\nSELECT * FROM {name}"
    return re.sub(
        r"@(\w+)\(([\w.]+)\)", lambda match: _expand_macro(*match.groups()), query
    )


def _expand_macro(macro_name: str, argument: str) -> str:
    if macro_name == "query":
        return f"({build_query(argument)})"
    return _SQL_MACROS[macro_name].format(argument)


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    resolved_deps = [
        cte_name for dep in direct_deps for cte_name in _resolve_dependencies(dep)
    ]
    return list(dict.fromkeys([*resolved_deps, name]))


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
