"""DuckDB SQL stating the expected result of jobs, over the input tables registered as
views under their names. Used by the tests to check each Spark job by a different route
(flat SQL with UNNEST and joins instead of nested Spark operators).

Placeholders shared by several files: ``{SETTLEMENT_RULES}`` becomes the settlement rules
as a VALUES list of ``(prefix, code)``, ``{HOME_CODE}`` the home participant code,
``{MEMBERS}`` a CTE ``members(member_code)`` of the home's active members and ``{PAIRS}``
CTEs ending in ``pairs``: every event column plus ``dl`` and ``cl``, one debit leg by one
credit leg (NULL for a missing side), ``max(1,d) x max(1,c)`` rows per event.
"""

from __future__ import annotations

from importlib import resources

from pixflat import HOME_CODE
from pixflat.functions.status import SETTLEMENT_RULES


def _values() -> str:
    return ", ".join(f"('{p}', '{c}')" for p, c in SETTLEMENT_RULES)


MEMBERS = """members AS (
  SELECT DISTINCT cod_pati_spi.S AS member_code FROM participant_registry
  WHERE cod_spb.S = '{HOME_CODE}' AND ind_pati_spi_ativ.S = 'true' AND cod_pati_spi.S IS NOT NULL
)"""

PAIRS = """ev AS (SELECT * FROM transfer_events),
debit_rows AS (
  SELECT ev.*, unnest(CASE WHEN coalesce(len(txt_mens_trsf_spi.debitos), 0) = 0 THEN [NULL]
                           ELSE txt_mens_trsf_spi.debitos END) AS dl
  FROM ev
),
pairs AS (
  SELECT debit_rows.*, unnest(CASE WHEN coalesce(len(txt_mens_trsf_spi.creditos), 0) = 0 THEN [NULL]
                                   ELSE txt_mens_trsf_spi.creditos END) AS cl
  FROM debit_rows
)"""


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The expected-result SQL of job ``name`` with its placeholders filled in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    text = text.replace("{MEMBERS}", MEMBERS).replace("{PAIRS}", PAIRS)
    return text.replace("{SETTLEMENT_RULES}", _values()).replace("{HOME_CODE}", HOME_CODE)
