"""Business jobs: the daily metrics, their quality gate and the reports
built on production, equipment and weather data."""
