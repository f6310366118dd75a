from cityledger.cli import main

raise SystemExit(main())
