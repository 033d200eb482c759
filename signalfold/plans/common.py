"""Shared building blocks of the jobs: inputs read once, derived tables built lazily."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from signalfold import session
from signalfold.functions import lexicon
from signalfold.operators import collect, features, headlines, topics
from signalfold.sources.tables import Tables, is_missing


class Inputs:
    """The landing folder of one job and the derived tables it shares.

    Every property is a lazy plan built once per job, so a job that needs
    the headline history twice plans it once.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        session.configure(spark)
        self.spark = spark
        self.base_dir = base_dir
        self.t = Tables(spark, base_dir)
        self._shared: dict[str, DataFrame] = {}

    # configuration tables
    @cached_property
    def relevance_terms(self) -> list[str]:
        return lexicon.terms(self.t.relevance_terms)

    @cached_property
    def themes(self) -> list[lexicon.Lexicon]:
        return lexicon.themes(self.t.themes)

    @cached_property
    def regions(self) -> list[lexicon.Lexicon]:
        return lexicon.regions(self.t.geo_regions)

    @cached_property
    def feeds(self) -> list[str]:
        return lexicon.distinct_values(self.t.feed_items, "source")

    # page views and edits
    @cached_property
    def latest_views(self) -> DataFrame:
        return collect.latest_article_views(self.t.article_views)

    @cached_property
    def page_views_daily(self) -> DataFrame:
        return collect.daily_page_views(self.latest_views)

    @cached_property
    def revisions_daily(self) -> DataFrame:
        return collect.daily_revisions(self.t.revisions)

    @cached_property
    def revisions_per_article_day(self) -> DataFrame:
        return collect.revisions_per_article_day(self.t.revisions)

    @cached_property
    def topic_activity(self) -> DataFrame:
        return topics.topic_activity(
            self.latest_views, self.revisions_per_article_day, self.t.topics
        )

    # headlines
    @cached_property
    def headline_history(self) -> DataFrame:
        return collect.headline_history(self.t.feed_items, self.relevance_terms)

    @cached_property
    def headline_counts(self) -> DataFrame:
        return collect.daily_headline_counts(self.headline_history, self.feeds)

    @cached_property
    def tagged_headlines(self) -> DataFrame:
        return headlines.tag_headlines(self.headline_history, self.themes, self.regions)

    @cached_property
    def theme_daily(self) -> DataFrame:
        return headlines.daily_theme_counts(self.tagged_headlines, self.themes)

    @cached_property
    def region_daily(self) -> DataFrame:
        return headlines.daily_region_mentions(self.tagged_headlines, self.regions)

    # news, hotspots
    @cached_property
    def news_daily(self) -> DataFrame:
        return collect.daily_news(self.t.news_timeline)

    @cached_property
    def hotspots_clean(self) -> DataFrame:
        return collect.clean_hotspots(self.t.hotspots)

    @cached_property
    def hotspots_daily(self) -> DataFrame:
        return collect.daily_hotspots(self.hotspots_clean)

    # feature table
    @cached_property
    def daily_sources(self) -> features.DailySources:
        def landed(name: str) -> bool:
            return not is_missing(self.spark, self.base_dir, name)

        return features.DailySources(
            news=collect.news_by_date(self.news_daily) if landed("news_timeline") else None,
            page_views=self.page_views_daily,
            revisions=self.revisions_daily,
            headlines=self.headline_counts,
            hotspots=self.hotspots_daily if landed("hotspots") else None,
        )

    @cached_property
    def feature_table(self) -> DataFrame:
        """The daily feature table, materialised once in the checkpoint folder.

        It is a few hundred rows per series but is the input of every model,
        so its lineage (all raw scans) is cut before fitting. Each job builds
        its own, so new data in the landing folder is always seen.
        """
        return self.shared(
            "feature_table",
            lambda: session.cut_lineage(features.build_feature_table(self.daily_sources)),
        )

    def shared(self, name: str, build) -> DataFrame:
        """A materialised table that the parts of one job share."""
        if name not in self._shared:
            self._shared[name] = build()
        return self._shared[name]

    @cached_property
    def ar_frame(self) -> DataFrame:
        return features.autoregressive_frame(self.feature_table)
