"""End-to-end jobs and per-query entry points.

Each query function takes ``(spark, tables_dir)``, reads the named Parquet
tables from ``tables_dir`` and returns a lazy DataFrame.

    readings         sensor readings: profile, clean, trim, daily and room reports
    temperature_band percentile band of the readings, kept up to date by day
    loading          daily mart: full reloads, incremental upserts, top-5 refresh
    documents        document collections -> relational tables, replication, exports
    audience         distinct and returning users from stored daily summaries
    marts            user activity, support efficiency and device reports
    payroll          salary statistics of payroll snapshots, snapshot export
    pets             landed JSON envelopes -> flat CSV rows
    topics           batch consumers, producers and parsers of message topics
    streams          entry points of the streaming jobs
    moderation       learned approve/reject decisions for the review queue
    recommendations  top-three product recommendations from review ratings
"""
