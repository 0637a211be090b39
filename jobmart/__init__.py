"""Job-market analytics on Spark.

Loads raw job-posting and company extracts, refines them through bronze,
silver and gold tables, checks their quality and answers questions about
titles, salaries, industries, company sizes and skills.
"""

__version__ = "0.1.0"
