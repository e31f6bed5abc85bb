"""The event-time count job, for binary, JSON or decoded input from stored or live topics."""
