"""lendscope: lending analytics as Spark DataFrame jobs.

Credit-loss stress testing, data-quality profiling and cleaning of a loan
performance panel, graduation (early payoff / refinance) risk modelling,
retention-offer uplift, offer targeting under a budget, and incentive-plan
what-if scoring. Every operator is a function from DataFrames to a DataFrame;
the jobs in ``lendscope.plans`` compose them and write their reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
