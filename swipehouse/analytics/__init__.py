"""Spend analytics for cards, cardholders and merchants: statements, trends, distributions and charge patterns."""
