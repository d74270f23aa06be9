"""Current state and change history derived from exported record versions."""
