"""Models fitted to game data: player strengths, ratings, outcomes, playing styles and preferences."""
