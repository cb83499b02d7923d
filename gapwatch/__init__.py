"""Highway trajectory and collision-risk analytics on Apache Spark."""
