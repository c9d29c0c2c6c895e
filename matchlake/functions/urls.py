"""Request URLs for the game's web API."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.functions.columns import ColumnOrName

# Replacements that convert Spark's form encoding to RFC 3986 path encoding.
_FORM_TO_PATH = {"+": "%20", "*": "%2A", "%7E": "~"}


def encode_path_segment(value: ColumnOrName) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``-._~``."""
    encoded = F.url_encode(value)
    for form_token, path_token in _FORM_TO_PATH.items():
        encoded = F.replace(encoded, F.lit(form_token), F.lit(path_token))
    return encoded


@dataclass(frozen=True)
class Service:
    """API endpoint configuration. Each ``{name}`` path placeholder is filled from that column."""

    host: str = "api.example"
    region: str = "americas"
    account_path: str = "/account/v1/accounts/by-handle/{nick}/{tag}"
    matchlist_path: str = "/match/v5/matches/by-puuid/{puuid}/ids"
    match_path: str = "/match/v5/matches/{matchId}"

    def url(self, endpoint: str) -> Column:
        """Build each row's URL for the ``account``, ``matchlist`` or ``match`` endpoint."""
        paths = {
            "account": self.account_path,
            "matchlist": self.matchlist_path,
            "match": self.match_path,
        }
        parts = [F.lit(f"https://{self.region}.{self.host}")]
        for literal, col_name, _, _ in Formatter().parse(paths[endpoint]):
            parts.append(F.lit(literal))
            if col_name:
                parts.append(encode_path_segment(col_name))
        return F.concat(*parts)


DEFAULT_SERVICE = Service()
