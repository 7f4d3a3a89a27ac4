"""Operator settings shared by the built-in queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from seriesmill.llm.mixing import MixtureLevel
from seriesmill.llm.url_filter import ALLOW, BLOCK, UrlRule

DOMAIN_SOURCES = {
    "encyclopedia": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6"),
    "news": ("src7", "src8", "src9", "src10"),
}
OTHER_DOMAIN = "web"
MIXTURE = (
    MixtureLevel("domain", {"web": 45, "encyclopedia": 20, "books": 20, "news": 15}),
    MixtureLevel("lang", {"en": 50, "de": 17, "fr": 17, "es": 16}, other_weight=2),
    MixtureLevel("source"),
)
MAX_EPOCHS = 2

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.seriesmill.surrogates.secret"
DEMO_KEY = "public key for trial runs"


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, falling back to ``DEMO_KEY``.

    Configure a secret for real data: the demo key is public, so it allows dictionary attacks.
    """
    return spark.conf.get(SURROGATE_KEY_CONF, DEMO_KEY)


def with_domain(docs: DataFrame) -> DataFrame:
    """Set each document's ``domain`` from its source."""
    source = col("source").cast("string")
    domain_cases = (
        when(source.isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return docs.withColumn("domain", coalesce(*domain_cases, lit(OTHER_DOMAIN)))
