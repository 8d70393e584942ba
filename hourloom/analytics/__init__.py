"""Read-only analyses of hours, attendance and projects."""
