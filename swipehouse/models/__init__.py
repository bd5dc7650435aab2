"""Models trained on transactions. Training is distributed, and scoring runs entirely in the JVM."""
