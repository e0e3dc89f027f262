"""DuckDB reference SQL of the streaming jobs' final tables.

After the whole feed has been read, each stream's table equals a batch
result over the same input, so the reference SQL is that of the batch job.
"""

from creatorlens.plans.campaign_sql import CAMPAIGN_REVENUE
from creatorlens.plans.executive_sql import DAILY_REVENUE_TREND
from creatorlens.plans.views_sql import CLEAN_CAMPAIGN_PERFORMANCE

STREAM_PERFORMANCE_INGEST = CLEAN_CAMPAIGN_PERFORMANCE
STREAM_DAILY_REVENUE = DAILY_REVENUE_TREND
STREAM_CAMPAIGN_REVENUE_UPSERT = CAMPAIGN_REVENUE
