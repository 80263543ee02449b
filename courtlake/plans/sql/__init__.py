"""DuckDB SQL that states independently what several jobs return.

Each ``<name>.sql`` file answers the job of the same name in
``courtlake.plans`` over the raw tables registered as views under their own
names. Files may use shared relations, composed in front of them by
:func:`check_sql`: ``games``, ``box`` and ``players`` (the normalised
tables), ``complete_days``, ``usage`` (the player-per-game table, from
``player_games.sql``), ``filtered`` (its rows under the saved default
filters) and ``saved_rows`` (its rows tagged with every saved filter state
they pass, from ``saved_filter_rows.sql``), ``versions`` (player profiles
over time, from ``profile_versions.sql``) and ``published`` (the serving
table, from ``publish_documents.sql``) and ``next_published`` (the same
after the next player snapshot). The test suite runs both sides
and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent

_SHARED = ("player_games", "profile_versions", "saved_filter_rows")

_LAKE = (
    "games AS ({games}),\n"
    "box AS ({box}),\n"
    "players AS ({players}),\n"
    "complete_days AS (SELECT DISTINCT \"day\" FROM games INTERSECT SELECT DISTINCT \"day\" FROM box),\n"
)

_FILTERED = (
    "SELECT * FROM usage WHERE age BETWEEN 20 AND 40 AND season_exp BETWEEN 1 AND 21 AND game_date IS NOT NULL"
)


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have check SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _SHARED)


def _next_snapshot() -> str:
    """``next_published``: the serving table once the later profiles have replaced the players, ages on 2025-07-07."""
    players = load("normalize_players").replace("FROM player_profiles", "FROM later_profiles").replace("2025-06-07", "2025-07-07")
    documents = load("publish_documents").replace("JOIN players p", "JOIN next_players p")
    return (
        f"next_players AS ({players}),\n"
        f"combined_again AS ({documents}),\n"
        "next_published AS (SELECT * FROM combined_again UNION ALL SELECT * FROM published"
        " WHERE doc_id NOT IN (SELECT doc_id FROM combined_again)),\n"
    )


def check_sql(name: str) -> str:
    """Runnable DuckDB SQL for job ``name``, with the shared relations in front."""
    return with_relations(load(name))


def with_relations(query: str) -> str:
    """``query`` with the shared relations in front."""
    body = query.strip().rstrip(";")
    lake = _LAKE.format(
        games=load("normalize_games"), box=load("normalize_box_scores"), players=load("normalize_players")
    )
    return (
        f"WITH {lake}"
        f"versions AS ({load('profile_versions')}),\n"
        f"usage AS ({load('player_games')}),\n"
        f"filtered AS ({_FILTERED}),\n"
        f"saved_rows AS ({load('saved_filter_rows')}),\n"
        f"published AS ({load('publish_documents')}),\n"
        f"{_next_snapshot()}"
        f"answer AS ({body})\n"
        "SELECT * FROM answer"
    )
