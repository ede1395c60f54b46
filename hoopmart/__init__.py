"""hoopmart: a basketball analytics warehouse on Apache Spark."""
