from session_signals.cli import main

main()
