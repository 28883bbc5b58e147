"""JVM-native column expressions, independent of the session time zone and ANSI mode."""
